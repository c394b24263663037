"""Exact deduplication that shuffles compressed fingerprints instead of full texts.

1. Each partition sorts its texts by a short fingerprint and sends the Golomb-coded fingerprints to
   the owner of each fingerprint range. This takes under two bytes per document.
2. Each owner responds to each message with a bitmap of the fingerprints it received at least twice.
3. The bitmaps return to the source partitions, whose texts have not been shuffled. Texts that are
   not flagged are unique.
4. Only the flagged texts, the duplicate candidates, are shuffled and compared byte by byte.

See Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, pmod, xxhash64

from roomtally.llm import golomb
from roomtally.llm.batches import sizes_to_offsets
from roomtally.llm.documents import texts
from roomtally.operators.joins import salted_join
from roomtally.sources.workspace import materialize

FINGERPRINTS_PER_OWNER = 2**22


def find_duplicate_groups(docs: DataFrame, precision_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: `doc_id`, `keep_id` (the largest id in its group), `group_size`,
    `kept` and `text_sha256` (of the normalized text). About one in `2**precision_bits` unique texts
    is a false-positive candidate, which costs time but never changes the result.

    Null and empty texts form one group. A null id is kept only if its group has no non-null id.
    Duplicate rows each count toward `group_size` and get the same result. `docs` is read twice and
    must produce the same partitions both times, as a stored table does.
    """
    flagged = materialize(find_duplicate_candidates(docs, precision_bits))
    unique = flagged.filter("text IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = flagged.filter("text IS NOT NULL")
    join_keys = ["text_sha256", "text"]
    groups = candidates.groupBy(*join_keys).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return unique.unionByName(
        salted_join(candidates, groups, join_keys, "inner")
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def find_duplicate_candidates(docs: DataFrame, precision_bits: int = 10) -> DataFrame:
    """Return each row's `doc_id`, `text_sha256` and, for candidates only, normalized `text`."""
    spark, num_rows = docs.sparkSession, docs.count()
    num_owners = max(
        spark.sparkContext.defaultParallelism, num_rows // FINGERPRINTS_PER_OWNER + 1
    )
    range_size = math.ceil((num_rows + 1) / num_owners) << precision_bits
    # Unicode lowercasing is faster than ASCII-only lowercasing, and can only add candidates.
    fingerprint = pmod(xxhash64(lower("text")), num_owners * range_size).alias(
        "fingerprint"
    )
    fingerprinted = texts(docs).select(
        fingerprint, "doc_id", col("text").cast("binary")
    )
    sorted_rdd = fingerprinted.sortWithinPartitions("fingerprint").rdd

    def build_messages(sender: int, rows: Iterable[Row]) -> Iterator[tuple]:
        fingerprints = np.fromiter((row.fingerprint for row in rows), np.int64)
        owners, starts = np.unique(fingerprints // range_size, return_index=True)
        for owner, chunk in zip(
            owners.tolist(), np.split(fingerprints % range_size, starts[1:])
        ):
            # Two copies are enough to flag a duplicate; the cap avoids skew from frequent texts.
            values, counts = np.unique(chunk, return_counts=True)
            yield owner, sender, len(chunk), golomb.compress(
                values.repeat(np.minimum(counts, 2))
            )

    def flag_candidates(pairs: Iterable[tuple[Row, bytes]]) -> Iterator[tuple]:
        for (_, bitmap), chunk in groupby(
            pairs, lambda pair: (pair[0].fingerprint // range_size, pair[1])
        ):
            groups = groupby((row for row, _ in chunk), lambda row: row.fingerprint)
            for (_, group), is_candidate in zip(
                groups, np.unpackbits(np.frombuffer(bitmap, np.uint8))
            ):
                for row in group:
                    text = bytes(row.text).lower()
                    yield row.doc_id, hashlib.sha256(text).hexdigest(), (
                        text if is_candidate else None
                    )

    schema = "owner int, sender int, documents long, code binary"
    messages = spark.createDataFrame(
        sorted_rdd.mapPartitionsWithIndex(build_messages), schema
    )
    flagged = (
        sorted_rdd.zip(_compute_duplicate_bitmaps(messages, sorted_rdd)).mapPartitions(
            flag_candidates
        )
        if num_rows
        else []
    )
    return spark.createDataFrame(
        flagged, "doc_id long, text_sha256 string, text binary"
    )


def _compute_duplicate_bitmaps(messages: DataFrame, source_rdd: RDD) -> RDD:
    """Return the bitmap for each row's message, aligned with `source_rdd` for zipping."""
    schema = "owner int, sender int, documents long, bitmap binary"
    return (
        messages.groupBy("owner")
        .applyInArrow(_flag_repeated_fingerprints, schema)
        .repartitionById(source_rdd.getNumPartitions(), "sender")
        .sortWithinPartitions("owner")
        .rdd.flatMap(lambda response: repeat(response.bitmap, response.documents))
    )


def _flag_repeated_fingerprints(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each of one owner's messages.

    Each distinct fingerprint gets one bit, which is set if the owner received it more than once.
    """
    decoded = list(map(golomb.expand, messages["code"].to_pylist()))
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_repeated = np.split(
        counts[inverse] > 1, sizes_to_offsets(list(map(len, decoded)))[1:-1]
    )
    bitmaps = [
        np.packbits(flags[np.diff(values, prepend=-1) > 0]).tobytes()
        for values, flags in zip(decoded, is_repeated, strict=True)
    ]
    return messages.drop_columns("code").append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )
