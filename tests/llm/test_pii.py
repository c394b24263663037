"""All addresses, numbers and identifiers in this module are synthetic test data."""

import hashlib
import random
import re

from roomtally.llm import pii, queries
from roomtally.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_spans(text) -> list[tuple]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a_é😀@@...  --+()\n0179",
        *(
            "a@b.c",
            "x.org",
            "10.0.0.1",
            "256",
            "000255",
            "4111111111111111",
            "4111 1111 1111 1111",
        ),
        *("+1 (555) 010-9999", "+4930"),
    ]
    fuzzed_rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(100, 3_000)
    ]
    rows = [*EDGE_CASE_ROWS, *fuzzed_rows, (10, "😀 a@b.c 1.2.3.4, " * 3_000)]
    actual = pii.find_personal_data(
        documents(spark, rows), pii.BootstrapSettings(turns=0)
    ).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    repeats = 10**5
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + ".",
        "a-" * repeats,
        "12 " * repeats,
        "a@b" + ".c" * repeats,
    ]
    spans_df = pii.find_personal_data(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert [len(row.spans) for row in spans_df.collect()] == [0, 0, 0, 0, 1]


def test_bootstrapping_iteratively_discovers_identifiers_from_seeds(spark):
    handles = ["kim_4711", "lee (at) example (dot) org", "555 0100 22", "@sam1984"]
    sentences = [
        *[(f"reach me at user{n}@example.org", None) for n in range(8)],
        *[(f"Reach me at {handle}", handle) for handle in handles],
        *[(f"forum account: {handle}", handle) for handle in handles],
        ("forum account: ZX-90210", "ZX-90210"),
        ("ask ZX-90210", "ZX-90210"),
        # A word that mostly precedes ordinary words is not a pattern, even if seeds also follow it.
        *[(f"the 10.0.0.{n} and the cat, the dog, the bird", None) for n in range(9)],
        ("the model-2000", None),
        # Duplicates of a single seed do not increase a pattern's support.
        *[("written by boss@example.org", None)] * 30,
        *[(f"written by robot-{n}000", None) for n in range(3)],
        # A frequent value is not flagged just because it appears once in a trusted context.
        *[("release 2024-01-01", None)] * 9,
        ("reach me at 2024-01-01", None),
    ]
    rows = [
        (n, f"😀 {generate_text(n, 5)} {sentence} {generate_text(n + 500, 5)}")
        for n, (sentence, _) in enumerate(sentences)
    ]

    def discover_identifiers(settings):
        return {
            row.doc_id: rows[row.doc_id][1][span.start : span.end]
            for row in pii.find_personal_data(
                documents(spark, rows), settings
            ).collect()
            for span in row.spans
            if span.kind == pii.DISCOVERED_KIND
        }

    expected = {doc_id: value for doc_id, (_, value) in enumerate(sentences) if value}
    assert discover_identifiers(pii.BootstrapSettings()) == expected
    assert set(discover_identifiers(pii.BootstrapSettings(turns=1)).values()) == set(
        handles
    )


def test_redaction_changes_only_detected_spans(spark, as_if_large):
    cases = [
        *[(doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS],
        (20, "a@b.org é😀 10.0.0.1", "[EMAIL] é😀 [IP]"),
        (None, "x me@10.0.0.1, 4111-1111-1111-1111 y", "x [EMAIL], [CARD] y"),
        *[(21, f"call +1 555 010 999{n}!", "call [PHONE]!") for n in range(4)],
        *[(22, "call 555-0123", "call [IDENTIFIER]")] * 2,
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    assert sort_rows(pii.redact_personal_data(docs_df).collect()) == sort_rows(
        (doc_id, text, *CONFLICTING_COLUMNS, {"a": 1}) for doc_id, _, text in cases
    )


def test_long_email_list_is_fully_redacted(spark):
    def format_list(entries) -> str:
        return "".join(f"\ufeff😀 {entry}" for entry in entries) + "\ufeff"

    addresses = [f"user{n}@example.org" for n in range(50_000)]
    (row,) = pii.redact_personal_data(
        documents(spark, [(1, format_list(addresses))])
    ).collect()
    assert row.text.split() == format_list(["[EMAIL]"] * len(addresses)).split()


def test_configured_seeds_and_credentials_are_redacted_and_bootstrap_patterns(spark):
    cases = [
        ("ask Jo Doe or kim_47.", "ask [IDENTIFIER] or [IDENTIFIER]."),
        ("Jo Doe", "[IDENTIFIER]"),
        ("Jo Doesburg, xJo Doe, kim_4711", "Jo Doesburg, xJo Doe, kim_4711"),
        ("at 12 Elm Rd (rear), a@b.org", "at [IDENTIFIER], [EMAIL]"),
        ('API_KEY = "9f3a27c1" expires soon', 'API_KEY = "[IDENTIFIER]" expires soon'),
        (
            "db_password: hunter22 expires soon",
            "db_password: [IDENTIFIER] expires soon",
        ),
        ("'token':'t0ps3cret' expires soon", "'token':'[IDENTIFIER]' expires soon"),
        ("and 77aa88bb expires soon", "and [IDENTIFIER] expires soon"),
        ("token = lexer.next_token", "token = lexer.next_token"),
        ("commit = 5d41402abc4b", "commit = 5d41402abc4b"),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    settings = pii.BootstrapSettings(
        seeds=["Jo Doe", "kim_47", "12 Elm Rd (rear)", "a@b.org", ""]
    )
    redacted_df = pii.redact_personal_data(docs_df, settings).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        expected for _, expected in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).isEmpty()


def test_report_serializes_spans(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.personal_data(spark, medium_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in REFERENCE_FORMATS
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
