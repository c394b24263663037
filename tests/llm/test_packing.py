import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtally.llm import packing, queries
from roomtally.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield each chunk's offset under best-fit packing, tracking free space per open bin."""
    free_spaces = []
    for length in lengths:
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                space - length,
            ]
        yield capacity - space


def validate_and_count_sequences(chunks, capacity) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_placement_matches_reference_best_fit(lengths, max_open_bins):
    bins = packing.OpenBins(20, max_open_bins)
    assert [bins.place(n)[1] for n in lengths] == list(
        reference_best_fit(lengths, 20, max_open_bins)
    )
    assert bins.open <= max_open_bins


def test_fullest_bin_is_closed_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError, match="1 to 10"):
        bins.place(11)


def test_sequences_contain_each_token_exactly_once(
    spark, tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 50)
    at_capacity = (11, "a " * 63)
    over_capacity = (12, "a " * 64)
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(0, 5_000)),
        at_capacity,
        over_capacity,
        *[(13, "a copy")] * 100,
    ]
    chunks_df = packing.chunk_documents(documents(spark, rows), tokenizer, capacity=64)
    packed_df = packing.pack_chunks(chunks_df, len(rows), capacity=64, open_bins=8)

    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk = ids[start : start + 64]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert len({row.sequence_id >> 32 for row in actual if row.doc_id == 13}) == 3


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert packing.pack_chunks(
        packing.chunk_documents(documents(spark, []), tokenizer), 0
    ).isEmpty()


def test_report_packing_is_near_optimal(spark, medium_dir, library_ids):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 4096)
    assert validate_and_count_sequences(chunks, 4096) <= min_sequences + 1

    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    for chunk in chunks[::10]:
        ids = [*library_ids(texts[chunk.doc_id]), 1][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
