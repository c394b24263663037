"""Tokenization for the abusive-clause grammar, and learning its insult lexicon from labels."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    rint,
)

from roomtally.llm.batches import EncodedWords, map_batches, sizes_to_offsets
from roomtally.llm.grammar import WORD_CLASSES, Symbol
from roomtally.sources.workspace import materialize

# Common English, German, French and Spanish insults, included unless the labels contradict them.
SEED_INSULTS = """idiot idiots moron stupid loser scum bastard asshole bitch jerk imbecile worthless
    dummkopf trottel arschloch abschaum  imbécile crétin connard abruti salaud
    idiota imbécil estúpido gilipollas cabrón""".split()
SEED_STRENGTH = 0.6
# Lift (toxic-to-clean frequency ratio) required for inclusion, and for full strength.
LEAST_LIFT, FULL_LIFT = 8, 100
MIN_DOCUMENTS = 3
STEM_LENGTHS = range(3, 11)

_PUNCTUATION_PATTERN = '[.!?;"“”„«»]'
# Each word's contexts are sharded across tasks to reduce skew. The most frequent words are short,
# so words of up to `_SHORT` letters get more shards.
_PARTS, _FEW_PARTS, _SHORT = 32, 4, 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fractions are rounded to multiples of this, so that their sums do not depend on summation order.
_SHARE_STEP = 2**-20


def tokenize_batch(batch: pa.Array) -> EncodedWords:
    """Split texts into lowercase words, clause terminators and quotes. Newlines end a clause."""
    words = EncodedWords.of(pc.replace_substring(batch, "\n", " . "))
    normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    needs_split = pc.invert(pc.utf8_is_alpha(normalized))
    pattern = rf"([\pL\pM]+(?:'[\pL\pM]+)*|{_PUNCTUATION_PATTERN})|."
    separated = pc.replace_substring_regex(
        normalized.filter(needs_split), pattern, r"\1 "
    )
    tokens = EncodedWords.of(pc.replace_with_mask(normalized, needs_split, separated))
    return EncodedWords(tokens.vocabulary, *words.expand(tokens.codes, tokens.offsets))


@dataclass(frozen=True)
class Lexicon:
    """Insults with strengths from 0 to 1: `words` match exactly and `stems` match as prefixes."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)

    def classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and strength. Only insults can have a strength below 1."""
        strengths = _lookup_values(vocabulary, self.words)
        for length in set(map(len, self.stems)):
            prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
            strengths = np.maximum(strengths, _lookup_values(prefixes, self.stems))
        classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        symbols = _lookup_values(vocabulary, classes).astype(np.int8)
        is_insult = (symbols == Symbol.OTHER) & (strengths > 0)
        symbols[is_insult] = Symbol.INSULT
        return symbols, np.where(is_insult, strengths, 1)


def _lookup_values(keys: pa.Array, mapping: dict[str, float]) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(list(mapping), pa.string())).fill_null(
        len(mapping)
    )
    return np.array([*mapping.values(), 0.0])[indices.to_numpy()]


def learn_lexicon(labelled: DataFrame, size: int) -> Lexicon:
    """Learn the `size` words and stems most significantly associated with the `toxic` label.

    All labelled text is counted. An entry must pass a likelihood-ratio test corrected for the
    number of words tested. Occurrences in the same context count once, including in the totals, so
    that a heavily duplicated document does not inflate the counts of its words.
    """
    word_counts = materialize(_aggregate_by_term(_count_distinct_contexts(labelled)))
    num_words, toxic_total, clean_total = word_counts.selectExpr(
        "count(*)", "sum(toxic)", "sum(clean)"
    ).first()
    seeds = dict.fromkeys(SEED_INSULTS, SEED_STRENGTH)
    if not toxic_total or not clean_total:
        return Lexicon(seeds)

    stems = (
        word_counts.withColumn("cut", explode(lit(list(STEM_LENGTHS))))
        .filter("cut <= length(term)")
        .withColumn("term", expr("left(term, cut)"))
    )
    terms = word_counts.withColumn("whole", lit(True))
    terms = terms.unionByName(_aggregate_by_term(stems).withColumn("whole", lit(False)))

    toxic, clean = col("toxic"), col("clean")
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_rate = (toxic + base_rate / 2) / (toxic + clean + 1 / 2)
    log_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    lift = toxic_rate / (1 - toxic_rate) * clean_total / toxic_total
    frequent = terms.filter(bit_count("texts") >= MIN_DOCUMENTS)
    scored = frequent.select(
        "term", "whole", "toxic", lift.alias("lift"), log_ratio.alias("evidence")
    )
    significant = scored.filter(
        (col("lift") >= LEAST_LIFT) & (col("evidence") >= math.log(num_words))
    )
    top_terms = significant.orderBy(desc("evidence"), "term", "whole").take(size)

    benign_seeds = word_counts.filter(
        col("term").isin(SEED_INSULTS) & (clean >= 5) & (lift < 2)
    )
    for row in benign_seeds.select("term").collect():
        del seeds[row.term]
    learned = {row.term: _compute_strength(row) for row in top_terms if row.whole}
    return Lexicon(
        seeds | learned,
        {
            row.term: _compute_strength(row)
            for row in _select_branching_stems(top_terms)
        },
    )


def _count_distinct_contexts(labelled: DataFrame) -> DataFrame:
    """Count each (`term`, context) pair once, split proportionally between `toxic` and `clean`.

    Counting it once per label would make a word with few possible contexts, such as a month, look
    as common in the small toxic class as in the much larger clean class.
    """
    array_fields = "place array<int>, toxic array<int>, uses array<int>"
    partial_counts = map_batches(
        labelled,
        _count_token_contexts,
        f"term string, part long, texts long, {array_fields}",
    )
    toxic_fraction = rint(F.sum("toxic") / F.sum("uses") / _SHARE_STEP) * _SHARE_STEP
    # Explode the arrays only after repartitioning, to keep the shuffle small.
    return (
        partial_counts.repartition("term", "part")
        .select("term", "part", "texts", inline(arrays_zip("place", "toxic", "uses")))
        .groupBy("term", "part", "place")
        .agg(toxic_fraction.alias("toxic"), bit_or("texts").alias("texts"))
        .withColumn("clean", 1 - col("toxic"))
    )


def _count_token_contexts(batch: pa.RecordBatch) -> dict:
    """Count contexts per token and shard, with a bitmap sketch of the token's toxic texts.

    `part` (the shard) and `place` together form a hash of the previous and next tokens.
    """
    tokens = tokenize_batch(batch["text"])
    hashes = _compute_checksums(tokens.vocabulary).astype(np.uint64)[tokens.codes]
    text_indices = tokens.owners
    prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
    next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
    is_toxic = np.asarray(batch["toxic"])[text_indices]
    sketches = np.zeros((len(tokens.vocabulary), 64), bool)
    sketches[
        tokens.codes[is_toxic],
        _compute_checksums(batch["text"])[text_indices[is_toxic]] % 64,
    ] = True

    context_hashes = (prev_hashes << 32 | next_hashes) * _HASH_MULTIPLIER
    context_hashes = ((context_hashes ^ context_hashes >> 32) * _HASH_MULTIPLIER).view(
        np.int64
    )
    num_shards = np.where(
        pc.utf8_length(tokens.vocabulary).to_numpy() <= _SHORT, _PARTS, _FEW_PARTS
    )
    shard_keys = (
        tokens.codes.astype(np.int64) * _PARTS
        + (context_hashes >> 24) % num_shards[tokens.codes]
    )
    context_ids = (context_hashes >> 32).astype(np.int32)
    occurrences = pa.table(
        {"list": shard_keys, "place": context_ids, "toxic": is_toxic.astype(np.int8)}
    )
    by_context = occurrences.group_by(["list", "place"], use_threads=False)
    counts = by_context.aggregate([("toxic", "sum"), ([], "count_all")]).sort_by("list")
    shard_keys, sizes = np.unique(counts["list"].to_numpy(), return_counts=True)

    def to_list_array(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), counts[name].combine_chunks()
        )

    return {
        "term": tokens.vocabulary.take(shard_keys // _PARTS),
        "part": shard_keys % _PARTS,
        "texts": np.packbits(sketches).view(np.int64)[shard_keys // _PARTS],
        "place": to_list_array("place"),
        "toxic": to_list_array("toxic_sum"),
        "uses": to_list_array("count_all"),
    }


def _compute_checksums(strings: pa.Array) -> np.ndarray:
    data = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, data), np.uint32, len(data))


def _aggregate_by_term(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return counts.groupBy("term").agg(*sums, bit_or("texts").alias("texts"))


def _compute_strength(entry: Row) -> float:
    return min(1.0, math.log(entry.lift, FULL_LIFT))


def _select_branching_stems(entries: list[Row]) -> list[Row]:
    """Return the stems whose toxic count is not dominated by a single more specific entry."""
    max_by_prefix: defaultdict[str, float] = defaultdict(float)
    for entry in entries:
        for length in range(len(entry.term) + entry.whole):
            max_by_prefix[entry.term[:length]] = max(
                max_by_prefix[entry.term[:length]], entry.toxic
            )
    return [
        row
        for row in entries
        if not row.whole and max_by_prefix[row.term] < 0.8 * row.toxic
    ]
