"""Pack tokenized documents into training sequences with bounded-space online best-fit packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtally.llm.batches import map_batches, sizes_to_offsets, pack_arrays, share
from roomtally.llm.bpe import Tokenizer
from roomtally.llm.documents import texts

CAPACITY = 4096
END_ID = 1
OPEN_BINS = 2048
PIECES_PER_TASK = 16_384
# A sequence id stores the task-local bin index in this many low bits and the partition id above.
_TASK_SHIFT = 32


class OpenBins:
    """Track at most `limit` partially filled sequences, indexed by free space.

    Bit f of the bitset is set if any bin has exactly f tokens free. The best fit for a chunk is
    then the lowest set bit at or above its length, and the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.open = self.started = 0
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._bitset = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting bin and return the bin index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if candidate_mask := self._bitset >> length << length:
            bin_index, free_space = self._take_fullest(candidate_mask)
        else:
            bin_index = self.started
            free_space = self.capacity
            self.started += 1
        if remaining := free_space - length:
            if self.open == self.limit:
                self._take_fullest(self._bitset)
            self._by_free[remaining].append(bin_index)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_index, self.capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_index = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bin_index, free_space


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text yields one chunk containing
    only `end_id`. Rows with a null or duplicate id are chunked independently.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_index = (
            np.arange(len(doc_index)) - sizes_to_offsets(chunk_counts)[doc_index]
        )
        length = np.minimum(capacity, doc_lengths[doc_index] - chunk_index * capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index,
            "start": chunk_index * capacity,
            "length": length,
            "ids": pack_arrays(
                np.insert(ids.astype("<u4"), offsets[1:], end_id),
                sizes_to_offsets(length),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts(docs), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame,
    expected_chunks: int,
    capacity: int = CAPACITY,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and a contiguous `offset` within it.

    `expected_chunks` is an estimate used only to size the job. Chunks are repartitioned evenly
    regardless of id, and each task packs its partition in one streaming pass. They arrive in hash
    buckets of about `open_bins`, longest first, so short chunks fill the gaps left by long ones.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_tasks = max(1, math.ceil(expected_chunks / PIECES_PER_TASK))
    bucket = pmod(
        xxhash64("doc_id", "piece", "length"),
        max(1, expected_chunks // num_tasks // open_bins),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << _TASK_SHIFT
        for batch in filter(len, batches):
            bin_index, offset = np.array(
                list(map(bins.place, batch["length"].to_pylist()))
            ).T
            batch = batch.append_column("sequence_id", pa.array(base_id + bin_index))
            yield batch.append_column("offset", pa.array(offset))

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.repartition(num_tasks)
        .sortWithinPartitions(bucket, desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `ids` and chunk `offsets`."""
    parts = array_sort(collect_list(struct("offset", "ids")))
    sequence_tokens = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            sequence_tokens.alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )
