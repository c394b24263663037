"""Detect PII by bootstrapping from known formats, using only native Spark expressions.

Seeds are values in a known format, values assigned to a key such as `password`, and values supplied
by the caller. The words around a seed or any identifier-like string are its context patterns, such
as `reach me _`. Patterns and values form a bipartite graph that is scored iteratively: a pattern is
scored from the known identifiers it matches, and a value takes the score of its best pattern.
Values discovered in one iteration can support new patterns in the next.

Two constraints limit semantic drift. A pattern is weighted by how often its words occur next to
identifiers rather than ordinary words across the corpus. A value is accepted only if a sufficient
fraction of its mentions occur in a trusted pattern.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from roomtally.functions.columns import evaluate_once
from roomtally.llm.documents import (
    DOC_KEY,
    with_doc_key,
    unpack_with_text,
    sanitize_text,
)
from roomtally.llm.expressions import encode_utf32, let, prefix_scan, stretch
from roomtally.llm.pii_formats import (
    FORMATS,
    formatted_spans,
    matches_any_format,
    find_matches,
    span,
)
from roomtally.operators.joins import fits_broadcast, lookup_join
from roomtally.sources.workspace import materialize

DISCOVERED_KIND = "identifier"
MIN_IDENTIFIER_LENGTH = 6

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_SEPARATOR = "[._@+/-]"
_OBFUSCATED_SEPARATOR = r" ?[\[(](?:at|dot)[\])] ?"
_GROUPED_DIGITS = r"\(?[0-9]{2,}+\)?(?:[ -][0-9]{2,}+)++(?![\p{L}@_]|\.[0-9])"
# Alphanumeric runs joined by separators, with at least one digit or non-hyphen separator.
_IDENTIFIER_PATTERN = (
    rf"(?=[\p{{L}}-]{{0,64}}+(?:[0-9]|(?:[._@]|{_OBFUSCATED_SEPARATOR}){_ALPHANUMERIC}))"
    rf"@?{_ALPHANUMERIC}++(?:(?:{_SEPARATOR}|{_OBFUSCATED_SEPARATOR}){_ALPHANUMERIC}++)*+"
)
MENTION_PATTERN = rf"(?<!{_ALPHANUMERIC})(?:{FORMATS['phone'].pattern}|{_GROUPED_DIGITS}|{_IDENTIFIER_PATTERN})"
_MENTION_PREFILTER = r"[0-9@_.\[(](?<!\.(?!\p{L}))"
_WORD = r"\p{L}++[:=#]?"
_CONTEXT_CHARACTERS = 64
# Key names commonly used for credentials in config files and source code.
_CREDENTIAL = (
    r"pass(?:word|wd|phrase)|secret|token|(?:api|access|private|secret)[ _-]?key"
)
_ASSIGNED_CREDENTIAL = rf"""(?i)(?:{_CREDENTIAL})["']?[ \t]*+[:=][ \t]*+["']?\z"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for identifier discovery.

    `seeds` are known identifiers in any format, reported wherever they occur as a whole token.
    A pattern is trusted once it matches `support` distinct known identifiers and reaches
    `confidence`; each unknown value it matches adds a penalty weighted by `doubt`. `share` is the
    minimum fraction of a value's mentions that must occur in one trusted pattern. `turns` is the
    maximum number of iterations, which limits how many patterns away from a seed a value can be.
    """

    seeds: Sequence[str] = ()
    support: int = 3
    confidence: float = 0.6
    doubt: float = 0.1
    share: float = 0.2
    turns: int = 5


_DEFAULT_SETTINGS = BootstrapSettings()


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Return `doc_id` and PII `spans` (`start`, `end`, `kind`) for each input row.

    Offsets are in code points, with `end` exclusive. Spans are ordered by kind, then by start.
    Kinds follow `FORMATS` order, then `DISCOVERED_KIND`, which includes seeds with no known format.
    Spans of different kinds may overlap. Null and empty texts have no spans. Rows with a null or
    duplicate id each get the spans of their own text, and duplicate documents add no support to
    a pattern.
    """
    return _with_spans(docs, settings).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the first. Texts without PII are unchanged.
    """

    def replace_spans(spans: Column, max_ends: Column, code_points: Column) -> Column:
        def render_segment(pii_span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            gap = stretch(code_points, prev_end, pii_span.start)
            return when(
                pii_span.start >= prev_end,
                format_string("%s[%s]", gap, upper(pii_span.kind)),
            )

        return concat_ws(
            "",
            transform(spans, render_segment),
            stretch(code_points, array_max(max_ends)),
        )

    def redact(spans: Column) -> Column:
        ends = prefix_scan(spans.end, greatest)
        text = encode_utf32(sanitize_text("row.text"))
        return let(
            ends,
            lambda max_ends: let(
                text, lambda code_points: replace_spans(spans, max_ends, code_points)
            ),
        )

    redacted_text = when(size("spans") > 0, let(sort_array("spans"), redact))
    return unpack_with_text(
        _with_spans(docs, settings).withColumn("text", redacted_text)
    )


def _with_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    keyed_docs = with_doc_key(docs)
    mentions = materialize(_extract_mentions(keyed_docs, settings))
    graph = _build_pattern_graph(mentions, keyed_docs, settings)
    discovered = lookup_join(
        mentions, _discover_identifiers(graph, settings), ["value"], "left_semi"
    )
    discovered = discovered.unionByName(mentions.filter("seed AND NOT formatted"))
    mention_span = span(DISCOVERED_KIND, col("start"), col("end"))
    discovered_spans = discovered.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(mention_span)).alias("added")
    )

    spans = concat(
        let(sanitize_text("row.text"), formatted_spans), coalesce("added", array())
    )
    return lookup_join(keyed_docs, discovered_spans, DOC_KEY).withColumn(
        "spans", evaluate_once(spans)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _extract_mentions(keyed_docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Extract each caller-supplied or identifier-like `value`, with its offsets and `patterns`.

    A mention is a `seed` if it is `formatted`, caller-supplied, or assigned as a credential.
    Credentials must contain a digit, to tell `token = 9f3a27c1` from `token = lexer.next_token`.
    """

    def build_patterns(
        words: Column, side: str, unigram_pos: int, bigram_pos: tuple[int, int]
    ) -> Column:
        def word_at(position: int) -> Column:
            return try_element_at(words, lit(position))

        bigram = concat(word_at(bigram_pos[0]), lit(" "), word_at(bigram_pos[1]))
        return transform(
            array_compact(array(word_at(unigram_pos), bigram)),
            lambda phrase: struct(phrase.alias("phrase"), lit(side).alias("side")),
        )

    text = sanitize_text("row.text")
    value = col("value")
    context_size = lit(_CONTEXT_CHARACTERS)
    before = let(
        _words(right("before", context_size)),
        lambda w: build_patterns(w, "before", -1, (-2, -1)),
    )
    after = let(
        _words(left("after", context_size)),
        lambda w: build_patterns(w, "after", 1, (1, 2)),
    )
    seeds = sorted(filter(None, settings.seeds), key=len, reverse=True)
    literals = [re.escape(seed) for seed in seeds]
    seed_regexes = [
        f"(?<!{_ALPHANUMERIC}){literal}(?!{_SEPARATOR}?{_ALPHANUMERIC})"
        for literal in literals
    ]
    may_match = text.rlike("|".join([_MENTION_PREFILTER, *literals]))
    # Include the previous match, since a key name such as `api_key` is itself a mention.
    left_context = right(concat_ws("", "previous", "before"), context_size)
    is_credential = value.rlike("[0-9]") & left_context.rlike(_ASSIGNED_CREDENTIAL)
    return (
        keyed_docs.select(
            *DOC_KEY,
            inline(
                when(
                    may_match,
                    find_matches(text, "|".join([*seed_regexes, MENTION_PATTERN])),
                )
            ),
        )
        .filter((length(value) >= MIN_IDENTIFIER_LENGTH) | value.isin(seeds))
        .withColumn("formatted", matches_any_format(value))
        .withColumn("seed", col("formatted") | value.isin(seeds) | is_credential)
        .withColumn("patterns", concat(before, after))
        .drop("before", "after", "previous")
    )


def _build_pattern_graph(
    mentions: DataFrame, keyed_docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build one edge per pattern and `value`, pruning patterns that can never be trusted.

    `selectivity` is the fraction of the phrase's occurrences that are adjacent to a mention.
    `share` is the fraction of the value's mentions that occur in the pattern.
    """
    pattern_key = ["phrase", "side"]
    use_count = F.count("*").alias("uses")
    edges = mentions.select("value", "seed", inline("patterns"))
    edges = materialize(edges.groupBy(*pattern_key, "value", "seed").agg(use_count))
    candidate_patterns = materialize(
        edges.groupBy(*pattern_key)
        .agg(F.sum("uses").alias("filled"), F.count("*").alias("values"))
        .filter(col("values") >= settings.support)
    )
    selectivity = col("filled") / greatest("filled", "count")
    selective_patterns = (
        candidate_patterns.join(
            _count_phrases(keyed_docs, candidate_patterns).hint("merge"),
            "phrase",
            "left",
        )
        .select(*pattern_key, selectivity.alias("selectivity"))
        .filter(col("selectivity") >= settings.confidence)
    )
    graph = materialize(lookup_join(edges, selective_patterns, pattern_key, "inner"))
    graph_mentions = lookup_join(
        mentions, graph.select("value").distinct(), ["value"], "left_semi"
    )
    graph = lookup_join(graph, graph_mentions.groupBy("value").count(), ["value"])
    return materialize(graph.withColumn("share", col("uses") / col("count")))


def _count_phrases(keyed_docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count unigrams and bigrams, restricted to `target_phrases` if it fits in a broadcast."""

    def zip_with_next(words: Column) -> Column:
        return arrays_zip(
            words.alias("word"), F.slice(words, 2, size(words)).alias("next")
        )

    pairs = keyed_docs.select(
        inline(let(_words(sanitize_text("row.text")), zip_with_next)).alias(
            "word", "next"
        )
    )
    bigram = concat("word", lit(" "), coalesce("next", lit("")))
    phrases = pairs.select(explode(array("word", bigram)).alias("phrase"))
    if fits_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _discover_identifiers(graph: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Score patterns and values iteratively, and return each discovered non-seed `value`."""
    pattern_key = ["phrase", "side"]
    discovered = graph.select("value", lit(0.0).alias("score")).limit(0)
    count = 0
    for _ in range(settings.turns):
        score = when(col("seed"), 1.0).otherwise(col("score"))
        evidence = F.sum(score)
        unknown_count = count_if(score.isNull())
        confidence = (
            F.max("selectivity")
            * evidence
            / (evidence + settings.doubt * unknown_count + 1)
        )
        trusted_patterns = (
            lookup_join(graph, discovered, ["value"])
            .groupBy(*pattern_key)
            .agg(confidence.alias("confidence"), F.count(score).alias("known"))
            .filter(
                f"known >= {settings.support} AND confidence >= {settings.confidence}"
            )
        )
        candidate_edges = graph.filter(~col("seed") & (col("share") >= settings.share))
        edges_by_value = lookup_join(
            candidate_edges, trusted_patterns, pattern_key, "inner"
        ).groupBy("value")
        discovered = materialize(edges_by_value.agg(F.max("confidence").alias("score")))
        prev_count, count = count, discovered.count()
        if count == prev_count:
            break
    return discovered
