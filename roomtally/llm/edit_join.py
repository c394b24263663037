"""An edit-distance self-join based on segment partitioning, using only native Spark expressions.

Split a line into t + 1 segments. Any line within t edits contains one of them unchanged, at nearly
the same position. Lines are therefore indexed by length, segment number and segment content, and
each line probes the index of every nearby length with the few substrings that could match (Li,
Deng, Wang and Feng, "Pass-Join", 2011). Candidates are verified with a bit-parallel edit distance.

Oversized buckets are partitioned recursively instead of scanned. Their lines share a segment, so
they match only if they still match without it, and the remainders are indexed the same way. This
handles skew without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    reverse,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from roomtally.functions.columns import evaluate_once
from roomtally.llm.edit_distance import (
    banded_edit_distance,
    common_prefix_length,
    signature,
)
from roomtally.llm.expressions import encode_utf32
from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize

BUCKET_SIZE = 512


def with_code_points(df: DataFrame, text: str) -> DataFrame:
    """Add the `length` of column `text` and its `utf32` encoding, which slices without a scan."""
    utf32_df = df.withColumn("utf32", encode_utf32(col(text)))
    return utf32_df.withColumn("length", shiftright(octet_length("utf32"), 2))


def segment_probes(
    scope: str, threshold: int, length_diffs: Iterable[int]
) -> list[Column]:
    """Build probes into the indexes of texts that are shorter by each of `length_diffs`.

    Requires the columns added by `with_code_points`. Texts match only if the SQL expression `scope`
    is equal for both. Each probe has a join `key`, the `start` and `size` of its substring, and an
    `own` flag marking the segments under which the text itself is indexed. Own probes come first.
    """
    probes = []
    for length_diff in length_diffs:
        target_len = f"(length - {length_diff})"
        for seg_idx in range(threshold + 1):
            start, end = (
                f"int({target_len} * {n}L DIV {threshold + 1})"
                for n in (seg_idx, seg_idx + 1)
            )
            # Some unchanged segment has at most one edit per segment on either side of it.
            segs_after = threshold - seg_idx
            for shift in range(
                max(-seg_idx, length_diff - segs_after),
                min(seg_idx, length_diff + segs_after) + 1,
            ):
                pos = f"{start} + {shift}"
                size = f"{end} - {start}"
                is_own = length_diff == shift == 0
                segment = f"substr(utf32, 4 * ({pos}) + 1, 4 * ({size}))"
                key = f"xxhash64({scope}, {target_len}, {seg_idx}, {segment})"
                fields = (
                    f"{key} AS key, {pos} AS start, {size} AS size, {is_own} AS own"
                )
                probes.insert(0 if is_own else len(probes), expr(f"struct({fields})"))
    return probes


def find_near_duplicate_lines(lines: DataFrame, threshold: int) -> DataFrame:
    """Find every line within `threshold` edits of an earlier line.

    `lines` must be distinct, with columns `digest`, `line` and the sort key `first`. Returns each
    near-duplicate's `digest` and, as `like`, the sort key of the line it matched. The best candidate
    is verified first and the others only if it fails, so a large cluster of near-duplicates takes
    about one comparison per line.
    """
    lines = materialize(lines.withColumn("signature", signature(col("line"))))
    probes, buckets = _build_segment_index(lines, threshold)

    def find_candidates(query_probes: DataFrame) -> DataFrame:
        def score_entry(entry: Column) -> Column:
            hamming_dist = bit_count(entry.signature.bitwiseXOR(col("signature")))
            return struct(
                hamming_dist.alias("flips"), entry.first, entry.digest.alias("other")
            )

        def is_candidate(entry: Column) -> Column:
            return (score_entry(entry).flips <= 4 * threshold) & (
                entry.first < col("first")
            )

        candidates = transform(F.filter("bucket", is_candidate), score_entry)
        return lookup_join(query_probes, buckets, ["key"], "inner").select(
            "digest", candidates.alias("found")
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        queries = lookup_join(materialize(pairs), lines, ["digest"], "inner")
        queries = queries.selectExpr(
            "digest AS asking", "line AS asked", "other AS digest"
        )
        line_pairs = lookup_join(queries, lines, ["digest"], "inner")
        distance = evaluate_once(
            banded_edit_distance(col("asked"), col("line"), threshold)
        )
        matches = line_pairs.withColumn("distance", distance).filter(
            col("distance") <= threshold
        )
        by_line = matches.groupBy(col("asking").alias("digest"))
        return materialize(by_line.agg(F.min("first").alias("like")))

    best_candidates = (
        find_candidates(probes)
        .groupBy("digest")
        .agg(F.min(array_min("found")).alias("best"))
    )
    best_matches = verify_pairs(
        best_candidates.filter("best IS NOT NULL").select("digest", "best.other")
    )
    fallback_candidates = find_candidates(
        lookup_join(probes, best_matches, ["digest"], "left_anti")
    )
    pairs = fallback_candidates.select(
        "digest", explode("found.other").alias("other")
    ).distinct()
    return best_matches.unionByName(verify_pairs(pairs))


def _build_segment_index(
    lines: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probes of all lines and the size-bounded index buckets, both keyed by `key`."""
    line_cols = ["digest", "first", "signature"]
    length_diffs = range(-threshold, threshold + 1)
    probe_cols = inline(array(*segment_probes("scope", threshold, length_diffs)))
    remainders = lines.selectExpr(
        *line_cols, "0L AS scope", "line AS rest", "true AS indexed"
    )
    probes_by_level = []
    while True:
        probes = (
            with_code_points(remainders, "rest").select("*", probe_cols).drop("utf32")
        )
        probes = probes.withColumn("indexed", expr("indexed AND own"))
        key_stats = (
            probes.filter("indexed")
            .groupBy("key")
            .agg(
                ceil(count("*") / BUCKET_SIZE).alias("parts"),
                (F.min("length") > threshold).alias("divisible"),
            )
        )
        skewed_keys = materialize(key_stats.filter("parts > 1"))
        probes = lookup_join(probes, skewed_keys, ["key"])
        # Lines too short to split again differ in few characters, so the alphabet bounds their count.
        salt = pmod(xxhash64("digest"), coalesce("parts", lit(1))).alias("part")
        probes_by_level.append(
            probes.filter("divisible IS NOT TRUE").select(
                *line_cols, "key", "indexed", salt
            )
        )
        if skewed_keys.filter("divisible").isEmpty():
            break
        remainders = _strip_shared_text(probes.filter("divisible"), line_cols)

    probes = materialize(reduce(DataFrame.unionByName, probes_by_level))
    entries = probes.filter("indexed").groupBy("key", "part")
    buckets = entries.agg(collect_list(struct(*line_cols)).alias("bucket")).drop("part")
    return probes.select(*line_cols, "key"), materialize(buckets)


def _strip_shared_text(probes: DataFrame, line_cols: list[str]) -> DataFrame:
    """Remove the shared segment from each bucket's lines, then their common prefix and suffix."""
    remainder = expr("concat(left(rest, start), substr(rest, start + size + 1))").alias(
        "rest"
    )
    remainders = probes.groupBy(*line_cols, col("key").alias("scope"), remainder)
    remainders = materialize(remainders.agg(bool_or("indexed").alias("indexed")))

    forward = col("rest")
    backward = reverse("rest")
    prefix_len = common_prefix_length(F.min(forward), F.max(forward))
    suffix_len = least(
        common_prefix_length(F.min(backward), F.max(backward)),
        F.min(length("rest")) - prefix_len,
    )
    affix_lengths = remainders.groupBy("scope").agg(
        prefix_len.alias("head"), suffix_len.alias("tail")
    )
    middle = expr("substr(rest, head + 1, length(rest) - head - tail)")
    trimmed = lookup_join(remainders, affix_lengths, ["scope"]).withColumn(
        "rest", middle
    )
    return materialize(trimmed.drop("head", "tail"))
