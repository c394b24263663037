"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Implemented entirely in native Spark expressions. Lines are shuffled as digests and segment hashes;
a line's text is fetched only if it shares a segment with a different line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    left,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from roomtally.llm.documents import (
    DOC_KEY,
    with_doc_key,
    place,
    unpack_with_text,
    sanitize_text,
)
from roomtally.llm.edit_join import (
    find_near_duplicate_lines,
    segment_probes,
    with_code_points,
)
from roomtally.llm.expressions import let
from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize

MAX_EDITS = 2
# Shorter lines are within a few edits of many unrelated lines, which would cause false positives.
MIN_LENGTH = 20


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, remaining `text`, `n_lines` and `removed` per row.

    Texts are split on line feeds, and lines are ordered by document and zero-based line number. A
    line is removed if an earlier line is identical, or if both have at least `min_length`
    characters and are within edit distance `max_edits`, even if the earlier line is also removed.
    No two remaining lines therefore match. `removed` lists each removed `line_no`, with the
    `like_doc_id` and `like_line_no` of an earlier matching line.

    Blank lines are always kept. A null text remains null and has no lines; a document with all its
    lines removed is kept with empty text. Rows with the same id and text are treated as one
    document and get the same result.
    """
    return _with_removed_lines(docs, max_edits, min_length).select(
        "doc_id",
        "text",
        zeroifnull(regexp_count("row.text", lit("\n")) + 1)
        .cast("long")
        .alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return all input rows and columns, with `text` deduplicated as in `dedup_lines`."""
    return unpack_with_text(_with_removed_lines(docs, max_edits, min_length))


def _with_removed_lines(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    keyed_docs = with_doc_key(docs)
    lines = materialize(_hash_lines(keyed_docs, max_edits, min_length))
    position = place("line_no")

    exact_groups = lines.groupBy("digest").agg(
        F.min(position).alias("like"), count("*").alias("copies")
    )
    near_matches = find_near_duplicate_lines(
        _fetch_line_text(keyed_docs, _find_candidate_lines(lines, max_edits)), max_edits
    )
    matches = exact_groups.filter("copies > 1").drop("copies").unionByName(near_matches)
    earliest = matches.groupBy("digest").agg(F.min("like").alias("like"))

    duplicates = lookup_join(lines.drop("keys"), earliest, ["digest"], "inner").filter(
        col("like") < position
    )
    removal = expr(
        "struct(line_no, like.doc_id AS like_doc_id, like.line_no AS like_line_no)"
    )
    removed = duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(removal)).alias("removed")
    )

    def join_remaining_lines(doc_lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), "removed.line_no"
        )
        return array_join(transform(kept_indices, lambda i: doc_lines[i]), "\n")

    text = when(isnull("removed"), col("row.text")).otherwise(
        let(_lines(), join_remaining_lines)
    )
    return lookup_join(keyed_docs, removed, DOC_KEY).withColumn("text", text)


def _lines() -> Column:
    return split(sanitize_text("row.text"), "\n")


def _hash_lines(keyed_docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the position, 128-bit `digest` and probe `keys` of each non-blank line."""
    # Only the longer line of each pair needs to probe.
    probes = segment_probes("0L", max_edits, range(max_edits + 1))
    keys = when(col("length") >= min_length, array(*[probe.key for probe in probes]))
    lines = keyed_docs.select(*DOC_KEY, posexplode(_lines()).alias("line_no", "line"))
    non_blank = with_code_points(lines.filter(col("line").rlike(r"(?U)\S")), "line")
    return non_blank.select(
        *DOC_KEY, "line_no", _line_digest().alias("digest"), keys.alias("keys")
    )


def _line_digest() -> Column:
    return unhex(left(sha2("line", 256), lit(32)))


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `first` position of each line on either side of a probe-to-segment match.

    Only matches between lines with different digests count.
    """
    probes = lines.select(
        *DOC_KEY, "line_no", "digest", posexplode("keys").alias("number", "key")
    )
    digest_hash = xxhash64("digest")
    has_match = (F.min(digest_hash) < F.max(digest_hash)) & bool_or(
        col("number") <= max_edits
    )
    shared_keys = (
        probes.groupBy("key")
        .agg(has_match.alias("meets"))
        .filter("meets")
        .select("key")
    )
    candidates = lookup_join(probes, shared_keys, ["key"], "left_semi")
    return candidates.groupBy("digest").agg(F.min(place("line_no")).alias("first"))


def _fetch_line_text(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's `digest` and `first` position together with its `line` text."""
    by_document = candidates.groupBy("first.doc_id", "first.text_hash")
    line_numbers = by_document.agg(collect_list("first.line_no").alias("numbers"))

    def select_lines(doc_lines: Column) -> Column:
        return transform("numbers", lambda i: struct(i, doc_lines[i]))

    lines = inline(let(_lines(), select_lines)).alias("line_no", "line")
    fetched = (
        lookup_join(keyed_docs, line_numbers, DOC_KEY, "inner")
        .select(*DOC_KEY, lines)
        .distinct()
    )
    return fetched.select(
        _line_digest().alias("digest"), place("line_no").alias("first"), "line"
    )
