import random

import pytest
from pyspark.sql.functions import bit_count, col

from roomtally.llm import edit_join, line_dedup
from roomtally.llm.edit_distance import banded_edit_distance, signature
from roomtally.sources.workspace import create_literal_df
from tests.llm.support import CONFLICTING_COLUMNS, documents, sort_rows, generate_text


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("threshold", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, threshold):
    rng = random.Random(threshold)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 30))) for _ in range(1_000)]
    pairs = [(text, apply_random_edits(rng, text, rng.randint(0, 7))) for text in texts]
    a, b = col("a"), col("b")
    hamming_col = bit_count(signature(a).bitwiseXOR(signature(b)))
    pairs_df = create_literal_df(spark, pairs, "a string, b string")
    distances_df = pairs_df.select(
        a, b, banded_edit_distance(a, b, threshold), hamming_col
    )
    for *pair, edit_distance, hamming_distance in distances_df.collect():
        assert edit_distance == min(levenshtein(*pair), threshold + 1)
        assert hamming_distance <= 4 * levenshtein(*pair)


@pytest.mark.parametrize(("max_edits", "bucket_size"), [(3, 512), (2, 12), (1, 4)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, max_edits, bucket_size):
    monkeypatch.setattr(edit_join, "BUCKET_SIZE", bucket_size)
    rng, min_length = random.Random(max_edits), 8
    base_lines = ["abcdefghijkl", "a" * 10, "😀é" * 5, "uvwxyz01"]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(200)
    ]
    lines += [f"see page {chr(0x4E00 + i)}" for i in range(40)]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[4 * doc_id : 4 * doc_id + 4])) for doc_id in range(60)
    ]

    def is_near_duplicate(a, b):
        return a == b or (
            min(len(a), len(b)) >= min_length and levenshtein(a, b) <= max_edits
        )

    for row in line_dedup.dedup_lines(
        documents(spark, rows), max_edits, min_length
    ).collect():
        line_indices = range(4 * row.doc_id, 4 * row.doc_id + 4)
        expected_lines = [
            lines[i]
            for i in line_indices
            if not any(is_near_duplicate(lines[i], other) for other in lines[:i])
        ]
        assert (row.text, row.n_lines, len(row.removed)) == (
            "\n".join(expected_lines),
            4,
            4 - len(expected_lines),
        )
        for line_no, match_doc_id, match_line_no in row.removed:
            match_index = 4 * match_doc_id + match_line_no
            assert match_index < line_indices[line_no] and is_near_duplicate(
                lines[match_index], lines[line_indices[line_no]]
            )


def test_handles_edge_cases_and_preserves_columns(spark, as_if_large):
    footer = "All rights reserved, and then some more."
    long_line = generate_text(0, 10_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"{footer}\n\n \nYes.\n{footer}", f"{footer}\n\n \nYes."),
        (4, f"Yes!\n\n \nYes.\n{footer.replace('.', '!!')}", "Yes!\n\n "),
        (5, "twice\ntwice", "twice"),
        (5, "twice\ntwice", "twice"),
        (None, f"twice\n{long_line}?\nlast", "last"),
        (6, long_line, long_line),
        (7, "\n".join(["again"] * 20_000), "again"),
        *[(doc_id, footer, "") for doc_id in range(100, 200)],
    ]

    def with_char_count(doc_id, text):
        return doc_id, text, None if text is None else len(text)

    rows = [with_char_count(doc_id, text) for doc_id, text, _ in cases]
    docs_df = documents(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated_df = line_dedup.remove_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*with_char_count(doc_id, expected_text), *CONFLICTING_COLUMNS, {"a": 1})
        for doc_id, _, expected_text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).isEmpty()
