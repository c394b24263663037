import hashlib

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtally.llm import bpe, queries
from roomtally.llm.bulk_tokenizer import BulkTokenizer
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    vocabulary_file,
)


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(1, 2): (1, 12), (2, 3): (0, 23), (1, 23): (2, 123), (7, 7): (3, 77)}
    assert bpe.merge([1, 2, 3], merges) == [123]
    assert bpe.merge([7, 7, 7, 1, 2], merges) == [77, 7, 12]
    assert bpe.merge([], merges) == []


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("kind", [bpe.Tokenizer, BulkTokenizer])
def test_encode_and_decode_match_reference_tokenizer(kind, file):
    path = vocabulary_file(file)
    tokenizer = kind(path)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)

    def assert_matches_reference(batch):
        ids, offsets = tokenizer.encode(pa.array(batch))
        expected_ids = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                batch, add_special_tokens=False
            )
        ]
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected_ids
        expected_texts = reference_tokenizer.decode_batch(
            expected_ids, skip_special_tokens=False
        )
        assert tokenizer.decode(ids, offsets).to_pylist() == expected_texts

    fragments = st.sampled_from([*"aAaé'sS .!<|\ńΣİ7", "'ll", "<|endoftext|>", "ing"])
    text_strategy = st.lists(fragments | st.characters(codec="utf-8"), max_size=30).map(
        "".join
    )
    settings(max_examples=50)(
        given(st.lists(text_strategy, min_size=1))(assert_matches_reference)
    )()
    assert_matches_reference([text or "" for _, text in EDGE_CASE_ROWS])
    assert_matches_reference(
        [f"{char} A{char}b, x{char}!" for char in map(chr, range(0x600))]
    )


def test_encodes_every_row_without_truncation(spark, library_ids):
    rows = [*EDGE_CASE_ROWS, (10, generate_text(0, 200_000))]
    encoded_rows = bpe.encode(documents(spark, rows), bpe.Tokenizer()).collect()
    assert sort_rows(encoded_rows) == sort_rows(
        (doc_id, library_ids(text)) for doc_id, text in rows
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    tokenizer = bpe.Tokenizer(vocabulary_file("byte_bpe_50k.json"))
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, [0, None, -1, 10**6, 1])]
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "doc_id long, ids array<int>"), tokenizer
    )
    assert sort_rows(decoded_df.collect()) == [(1, ""), (2, '! "')]


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, tokenizer, library_ids
):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert bpe.encode(invalid_utf8_df, tokenizer).first().ids == library_ids("a�b")


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode(documents(spark, []), tokenizer, with_decoded=True).isEmpty()


def test_token_digests_match_reference_ids(spark, small_dir, library_ids):
    text_by_id = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.token_digests(spark, small_dir).collect()
    assert len(report) == len(text_by_id)
    for row in report:
        expected_ids = library_ids(text_by_id[row.doc_id])
        assert row.n_tokens == len(expected_ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, expected_ids)).encode()).hexdigest()
        )
