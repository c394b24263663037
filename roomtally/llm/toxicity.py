"""Score toxicity from the clauses matched by a weighted finite-state grammar.

Two things are learned from labels: which words and stems are insults, and how a document's clause
scores and length map to a probability. The grammar weights each insult or threat within its
clause. Scoring reads only the text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bool_or, col, xxhash64

from roomtally.llm.batches import split_batches, map_batches, share
from roomtally.llm.documents import texts, sanitize_text
from roomtally.llm.grammar import Grammar, Symbol
from roomtally.llm.lexicon import Lexicon, learn_lexicon, tokenize_batch
from roomtally.operators.joins import lookup_join

THRESHOLD = 0.5
# Weights for `ToxicityModel.features` when there are no labels, and the prior mean for fitting.
PRIOR_WEIGHTS = (-4.0, 2.0, 2.0, 0.5, 0.0)
_PRIOR_PRECISION = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a grammar over its symbols, and logistic regression weights for text features."""

    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS
    grammar: Grammar = field(default_factory=Grammar)

    def features(self, batch: pa.Array) -> np.ndarray:
        """Return per-text features: intercept, clause score max, sum and density, and length."""
        tokens = tokenize_batch(batch)
        symbols, strengths = self.lexicon.classify(tokens.vocabulary)
        can_match = np.isin(symbols, [Symbol.INSULT, Symbol.HARM])[tokens.codes]
        max_score, total_score = np.zeros((2, len(batch)))
        for doc_index in np.unique(tokens.owners[can_match]):
            codes = tokens.codes[
                tokens.offsets[doc_index] : tokens.offsets[doc_index + 1]
            ]
            clause_scores = list(
                self.grammar.clause_scores(symbols[codes].data, strengths[codes].data)
            )
            max_score[doc_index], total_score[doc_index] = max(
                clause_scores, default=0
            ), sum(clause_scores)
        density = 100 * total_score / np.maximum(tokens.sizes, 1)
        # Length applies only to texts with a match, so all unmatched texts get the same features.
        log_features = np.log1p(
            [total_score, density, tokens.sizes * (total_score > 0)]
        )
        return np.column_stack([np.ones(len(batch)), np.tanh(max_score), *log_features])

    def scores(self, batch: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.features(batch) @ self.weights)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicon_size: int = 20_000,
    calibration_rows: int = 200_000,
) -> ToxicityModel:
    """Train a model on the documents that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    The lexicon is learned from all labelled documents. The five logistic regression weights are
    fitted on a hash-based sample of at most `calibration_rows`. Null ids and labels are ignored,
    and an id with multiple labels is toxic if any of them is positive. With no labels, the model
    falls back to the seed insults and prior weights.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("int") > 0).alias("toxic"))
    labelled_docs = lookup_join(texts(docs), doc_labels, ["doc_id"], "inner")
    model = ToxicityModel(learn_lexicon(labelled_docs, lexicon_size))
    broadcast_model = share(docs.sparkSession, model)
    num_features = len(PRIOR_WEIGHTS)

    def extract_features(batch: pa.RecordBatch) -> dict:
        values = broadcast_model.value.features(batch["text"]).ravel()
        return {
            "features": pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_features, values
            )
        }

    schema = "doc_id long, toxic boolean, features array<double>"
    featurized_docs = map_batches(labelled_docs, extract_features, schema)
    sample = (
        featurized_docs.orderBy(xxhash64("doc_id"), "features")
        .limit(calibration_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return replace(model, weights=_fit_logistic(features, sample["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted` (0 or 1) for each input row.

    Null and empty texts get the same score as any other text with no matching clause.
    """
    scored = texts(docs).select(
        "doc_id", _toxicity_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below `THRESHOLD`, with all columns unchanged."""
    return docs.filter(_toxicity_score_column(docs.sparkSession, model) < THRESHOLD)


def _toxicity_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = share(spark, model)

    @arrow_udf("double")
    def toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield pa.array(broadcast_model.value.scores(batch["text"]))

    return toxicity(sanitize_text())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit MAP weights by Newton's method, with a Gaussian prior centred on `PRIOR_WEIGHTS`."""
    weights = np.zeros(len(PRIOR_WEIGHTS))
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probabilities) - _PRIOR_PRECISION * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(weights)), gradient
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())
