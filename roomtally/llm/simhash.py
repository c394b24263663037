"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    min_by,
    to_json,
)
from xxhash import xxh64_intdigest

from roomtally.llm.batches import map_batches
from roomtally.llm.documents import DOC_KEY, with_doc_key, place, sanitize_text
from roomtally.llm.hamming import find_spanning_edges
from roomtally.operators.components import connected_components
from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_HASH_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint by bitwise majority vote over XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hex), `component_id` and `component_size` for each input row.

    Fingerprints that differ in at most `max_distance` bits are linked, and `component_id` is the
    smallest `doc_id` in the connected component. It is null only if all of those ids are null.
    Null and empty texts have fingerprint 0, which is linked like any other. Duplicate ids and
    duplicate rows are counted separately.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of each component, the first in corpus order, with all its columns."""
    is_retained = bool_or(place() == col("first")).alias("stays")
    near_duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        "size > 1"
    )
    key_stats = near_duplicates.groupBy(*DOC_KEY).agg(
        is_retained, count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter("NOT stays OR rows > 1").drop("rows"))
    deduplicated = lookup_join(with_doc_key(docs), duplicate_keys, DOC_KEY, "left_anti")

    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        rows_by_key = lookup_join(
            with_doc_key(docs), retained_keys, DOC_KEY, "left_semi"
        ).groupBy(*DOC_KEY)
        deduplicated = deduplicated.unionByName(
            rows_by_key.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, `fingerprint`, and the `first` and `size` of its component.

    `first` and `size` are null for singleton components.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
        return {"fingerprint": [simhash(text, shingle_words) for text in encoded_texts]}

    keyed_docs = with_doc_key(docs).select(
        *DOC_KEY, sanitize_text("row.text").alias("text")
    )
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = materialize(map_batches(keyed_docs, compute_fingerprints, schema))
    by_fingerprint = fingerprints.groupBy("fingerprint")
    fingerprint_stats = materialize(
        by_fingerprint.agg(F.min(place()).alias("first"), count("*").alias("size"))
    )

    edges = find_spanning_edges(fingerprint_stats.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        fingerprint_stats.join(components.hint("merge"), "fingerprint", "left")
        .filter("size > 1 OR leader IS NOT NULL")
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    component_stats = members.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    component_lookup = lookup_join(
        members.select("fingerprint", "leader"), component_stats, ["leader"]
    ).drop("leader")
    return lookup_join(fingerprints, component_lookup, ["fingerprint"])
