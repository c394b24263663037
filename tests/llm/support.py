"""Test data and helpers for the corpus operators. All text and personal data is synthetic."""

import os
import random
from pathlib import Path

from roomtally.sources.workspace import create_literal_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "text_hash",
        "score",
        "held_out",
        "length",
        "offset",
        "ids",
        "fingerprint",
        "first",
    ),
    *(
        "line",
        "digest",
        "removed",
        "spans",
        "count",
        "kept",
        "key",
        "value",
        "_salt",
        "odd.name",
    ),
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two words"),
    (6, "İstanbul ΟΔΟΣ STRAẞE a b \x1c\x85 é it's 日本語 😀 \x00 <|endoftext|>x </s>"),
    (7, "the same text under one id"),
    (7, "the same text under one id"),
    (8, "one text under a shared id"),
    (8, "and quite another, under that id too"),
    (None, "a text without an id"),
    (-(2**62), "The Same Text Under One Id"),
    (9, "ab" * 5_000),
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random text from a vocabulary that depends only on `alphabet`."""
    rng = random.Random(alphabet)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(400)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    extended_rows = [(*row, *CONFLICTING_COLUMNS, [("a", 1)]) for row in rows]
    return create_literal_df(
        spark, extended_rows, f"{schema}, {extra_schema}, tags map<string, int>"
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def vocabulary_file(file_name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))
