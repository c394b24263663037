import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtally.llm import golomb
from roomtally.llm.exact_dedup import find_duplicate_groups, find_duplicate_candidates
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)))
def test_golomb_coding_round_trips(values):
    encoded = golomb.compress(np.array(sorted(values), np.int64))
    assert golomb.expand(encoded).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.compress(values)) < 11.7 * len(values)


@pytest.mark.parametrize("precision_bits", [0, 10])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, as_if_large, precision_bits
):
    long_text = generate_text(0, 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        *[(20, "École"), (21, "école"), (22, "éCOLE"), (23, "one "), (None, "ONE")],
        *[(24, long_text), (25, long_text.upper()), (26, long_text + "!")],
        *[
            (n, "hot" if n % 3 == 0 else generate_text(n % 400, 3))
            for n in range(100, 700)
        ],
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, doc_ids in groups.items():
        canonical_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id, digest)
            for doc_id in doc_ids
        ]
    result_df = find_duplicate_groups(documents(spark, rows), precision_bits)
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_duplicate_candidates_have_few_false_positives_after_shuffle(spark):
    docs_df = spark.range(5_000).selectExpr("id AS doc_id", "string(id % 4990) AS text")
    candidates_df = find_duplicate_candidates(docs_df.repartition(5, "doc_id")).filter(
        "text IS NOT NULL"
    )
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    assert candidate_ids >= {*range(10), *range(4_990, 5_000)}
    assert len(candidate_ids) < 50


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
