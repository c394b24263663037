import hashlib
import math
import re
import struct
import zlib
from collections import Counter

import pytest
import tokenizers
from pyarrow import parquet

from roomtally.llm import queries
from tests.llm.support import sort_rows, vocabulary_file
from tests.support import assert_same_rows, run_duckdb_sql


@pytest.fixture(scope="module")
def corpus(medium_dir) -> dict[int, str]:
    rows = parquet.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_duplicates", "nearest_vectors"],
)
def test_reports_match_reference_sql(spark, medium_dir, query, sql):
    actual = query(spark, medium_dir).toArrow()
    expected = run_duckdb_sql(medium_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_lines_are_deduplicated_without_python_udfs(spark, small_dir, capsys):
    report_df = queries.deduplicated_lines(spark, small_dir)
    rows = report_df.collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    assert (
        sum(row.n_removed for row in rows)
        == sum(row.removed.count(":") for row in rows) / 2
        > 0
    )
    report_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_token_digests_match_tokenizers_library(spark, medium_dir, corpus, library_ids):
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_file())
    expected = []
    for doc_id, text in corpus.items():
        ids = library_ids(text)
        digest_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(queries.token_digests(spark, medium_dir).collect()) == sort_rows(
        expected
    )


def test_packed_chunks_cover_all_tokens_without_gaps(
    spark, medium_dir, corpus, library_ids
):
    expected = []
    for doc_id, text in corpus.items():
        ids = [*library_ids(text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, chunk_index, start, len(chunk), checksum))
    rows = queries.packed_pieces(spark, medium_dir).collect()
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)

    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 4096)
