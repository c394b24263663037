import pytest

from roomtally.llm import queries
from roomtally.llm.language_id import fit_language_model, identify_languages
from roomtally.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text

# Synthetic languages. The first two share half of their alphabets.
ALPHABETS = {"aa": "abcdefghijkl", "bb": "ghijklmnopqr", "cc": "αβγδεζηθικλμ"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, generate_text(0, 5_000, ALPHABETS["cc"]), None),
        (2, " ", "blank"),
    ]
    return fit_language_model(documents(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 90, "bb": 210},
        {"aa": 150, "bb": 60, "cc": 90},
        {"cc": 1},
    ]
    rows = [
        (
            doc_id,
            " ".join(
                generate_text(50, num_words, ALPHABETS[lang])
                for lang, num_words in mixture.items()
            ),
        )
        for doc_id, mixture in enumerate(mixtures)
    ]
    for row in identify_languages(documents(spark, rows), model).collect():
        mixture = mixtures[row.doc_id]
        expected_proportions = {
            lang: num_words / sum(mixture.values())
            for lang, num_words in mixture.items()
        }
        assert row.proportions == pytest.approx(expected_proportions, abs=0.03)
        assert (row.lang_pred, row.score) == max(
            row.proportions.items(), key=lambda item: item[1]
        )


def test_single_foreign_word_does_not_add_second_language(spark, model):
    text = generate_text(50, 300, ALPHABETS["aa"]) + " mn"
    assert identify_languages(
        documents(spark, [(1, text)]), model
    ).first().proportions == {"aa": 1}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "12 + 34 = 46 😀"),
        (21, "語"),
        (22, generate_text(1, 200_000, ALPHABETS["bb"])),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_handles_empty_training_data_and_input(spark, model):
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out_df.collect()]
    assert len(is_correct) > 200
    assert sum(is_correct) >= 0.98 * len(is_correct)
