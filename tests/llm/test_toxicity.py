import random

import pyarrow as pa
import pytest

from roomtally.llm import queries
from roomtally.llm.lexicon import SEED_INSULTS, SEED_STRENGTH, Lexicon, learn_lexicon
from roomtally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text

UNTRAINED_MODEL = ToxicityModel(Lexicon(dict.fromkeys(SEED_INSULTS, SEED_STRENGTH)))
LABEL_SCHEMA = "doc_id long, toxic int"


# The insults and threats in this file are synthetic test data.
@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You are an idiot.", 'Sam said "Stop. You are an idiot."'),
        ("Sam said so. You are an idiot.", "Sam said you are an idiot."),
        ('"Hello", you idiot!', 'Hello, "you idiot"!'),
        ("It is not me but you, idiot", "It is for you\nIdiot is a novel"),
        ("I will kill you.", "I will never kill you."),
        ("I’ll kill you", "I'll kill the process"),
        ("We hurt you", "Bright light can hurt you"),
        ("Du bist ein Trottel!", "Du bist kein Trottel!"),
        ("Je vais te tuer", "Je ne vais pas te tuer"),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    toxic_score, harmless_score = UNTRAINED_MODEL.scores(pa.array([toxic, harmless]))
    assert harmless_score < 0.5 < toxic_score


def test_learns_new_insults_and_stems_from_labels(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        words = generate_text(doc_id, 40).split()
        if is_toxic := doc_id % 5 == 0:
            words[3], words[20] = (
                "zorg" + "".join(rng.choices("aeiourst", k=2)),
                "Yuxx,",
            )
        else:
            words[rng.randrange(40)] = "jerk"
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    duplicates = [
        (doc_id, "zorgaa waved at the quiet wombat") for doc_id in range(300, 340)
    ]
    labels += [
        *[(doc_id, 1) for doc_id, _ in duplicates],
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + duplicates),
        create_literal_df(spark, labels, LABEL_SCHEMA),
    )

    test_phrases = [
        "zorgling yuxx",
        "zorgling zorgful",
        "quiet wombat",
        "jerk jerk",
        "yuxxle yuxxle",
    ]
    scores = model.scores(
        pa.array([f"{generate_text(1_000, 38)} {phrase}" for phrase in test_phrases])
    )
    assert (scores >= 0.5).tolist() == [True, True, False, False, False]


def learned_words(spark, rows) -> set[str]:
    """Return non-seed terms learned from `rows` plus 1,000 baseline texts (5% contain "yuxx")."""
    baseline = [(generate_text(n, 200), False) for n in range(950)]
    baseline += [
        (f"{generate_text(n, 100)} yuxx {generate_text(n + 50, 100)}", True)
        for n in range(950, 1_000)
    ]
    lexicon = learn_lexicon(
        create_literal_df(spark, baseline + rows, "text string, toxic boolean"), 1_000
    )
    return {*lexicon.words, *lexicon.stems} - set(SEED_INSULTS)


@pytest.mark.parametrize("numbered", [False, True])
def test_duplicates_do_not_add_words_with_many_contexts_to_lexicon(spark, numbered):
    distinct_rows = [
        (f"{generate_text(n, 200)} yuxx", True) for n in range(2_000, 2_600)
    ]
    duplicates = [
        (f"{generate_text(5_000, 6)} yuxx {n * numbered}", True) for n in range(6_000)
    ]
    assert learned_words(spark, distinct_rows + duplicates) == {"yuxx"}


def test_word_with_few_contexts_under_both_labels_is_not_learned(spark):
    phrases = [
        f"{generate_text(n, 1)} until {generate_text(n + 40, 1)}" for n in range(40)
    ]
    rows = [(phrase, n == 0) for phrase in phrases for n in range(20)]
    assert learned_words(spark, rows) == {"yuxx"}


def test_edge_case_rows_are_scored_and_filtered_without_truncation(spark):
    trailing_threat_row = (
        10,
        generate_text(0, 200_000) + ". I will kill you, you idiot.",
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, trailing_threat_row])
    model = fit_toxicity_model(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in scored_rows if row.predicted] == [10]
    assert all(0 < row.score < 1 for row in scored_rows)
    expected_df = docs_df.filter("doc_id IS DISTINCT FROM 10")
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        expected_df.collect()
    )


def test_handles_empty_input_and_blank_training_texts(spark):
    labels_df = create_literal_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    model = fit_toxicity_model(documents(spark, [(1, None), (2, "")]), labels_df)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02
