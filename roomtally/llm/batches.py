"""Helpers for running NumPy and Arrow code on size-bounded text batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 * 2**20
TRANSFER_BYTES = 2 * 2**20
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Serializes with cloudpickle, since broadcasts would pickle a model's class by reference."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of documents is tens of megabytes, and both the JVM and Python keep off-heap
    buffers of that size. A multi-stage job that also fills the heap has no memory left for them.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, TRANSFER_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so each holds at most `limit` bytes of `column`, plus one row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        total_bytes = int(sizes.sum())
        chunk_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // limit) // total_bytes
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))
    # The worker is reused across tasks and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded batch, passing through `schema` columns it omits."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, limit):
            result = func(batch)
            columns = [
                result[name] if name in result else batch[name]
                for name in arrow_schema.names
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` delimited by `offsets` into one binary value."""
    buffers = [
        *pa.array(offsets * values.itemsize, pa.int32()).buffers(),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(packed: list[bytes], dtype: Any) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of `dtype` and per-value offsets."""
    sizes = (
        np.fromiter(map(len, packed), np.int64, len(packed)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(packed), dtype), sizes_to_offsets(sizes)


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a string array and per-string offsets."""
    _, offsets_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(offsets_buf, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of a text batch, dictionary-encoded so each distinct word is processed once.

    `codes` holds each word's index in `vocabulary`; text `i` spans `offsets[i]:offsets[i + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        return cls.listed(pc.ascii_split_whitespace(texts))

    @classmethod
    def listed(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Dictionary-encode texts that are already split into words, dropping empty strings."""
        non_empty = pc.not_equal(pc.binary_length(word_lists.values), 0)
        empty_idx = np.flatnonzero(pc.invert(non_empty).to_numpy(zero_copy_only=False))
        encoded = word_lists.values.filter(non_empty).dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        offsets = offsets - np.searchsorted(empty_idx, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand a slice of `values` per vocabulary entry into flat values and per-text offsets."""
        per_word = pa.LargeListArray.from_arrays(offsets, values).take(self.codes)
        return per_word.values.to_numpy(), per_word.offsets.to_numpy()[self.offsets]
