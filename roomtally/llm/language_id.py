"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over byte n-grams, counted over all its labelled
documents. A word's n-grams give its likelihood in each language. Expectation-maximisation (EM) then
estimates the language proportions that best explain a document's words. Languages are selected
greedily, largest proportion first, while each improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomtally.llm.batches import (
    BATCH_BYTES,
    EncodedWords,
    split_batches,
    get_utf8_buffers,
    map_batches,
    sizes_to_offsets,
    share,
)
from roomtally.llm.documents import texts
from roomtally.sources.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Adding a language must improve the natural log likelihood by more than this + log(word count) / 2.
PENALTY = 8.0
ITERATIONS = 10
# Maximum number of weights (languages * buckets), capped because the model is broadcast.
MODEL_WEIGHTS = 2**26

_SPACE = ord(" ")
# Map non-letter ASCII bytes to spaces, so that they act as word separators.
_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint32
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of each hashed n-gram (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def shares(self, batch: pa.Array) -> np.ndarray:
        """Estimate the proportion of each language (columns) in the words of each text (rows)."""
        words = EncodedWords.of(batch)
        bucket_bits = len(self.log_probabilities).bit_length() - 1
        ngrams, offsets = _hash_ngrams(words.vocabulary, bucket_bits)
        byte_scores = sum(
            self.log_probabilities.take(buckets, axis=0) for buckets in ngrams
        )
        # Each byte appears in n-grams of every length, so scale down to avoid overcounting it.
        word_scores = (
            np.add.reduceat(byte_scores, offsets[:-1]).T.copy() / MAX_NGRAM_LENGTH
        )
        max_scores = word_scores.max(axis=0)
        # Clip the log likelihood ratios so that one word cannot outweigh the per-language penalty.
        likelihoods = np.exp(np.maximum(word_scores - max_scores, -PENALTY))

        pairs = (words.owners << 32 | words.codes)[(max_scores < 0)[words.codes]]
        pairs, counts = np.unique(pairs, return_counts=True)
        sizes = np.bincount(pairs >> 32, minlength=len(batch))
        word_stats = _WordLikelihoods(
            likelihoods.take(pairs & 0xFFFFFFFF, axis=1), counts.astype("f4"), sizes
        )
        proportions = np.zeros((len(batch), len(self.languages)))
        proportions[sizes > 0] = _select_languages(word_stats.only(sizes > 0)).T
        return proportions


@dataclass(frozen=True)
class _WordLikelihoods:
    """Per-language likelihoods and counts of the distinct words in each text of a batch.

    `sizes` holds the number of distinct words per text.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def only(self, text_mask: np.ndarray) -> _WordLikelihoods:
        word_mask = np.repeat(text_mask, self.sizes)
        return _WordLikelihoods(
            self.likelihoods.compress(word_mask, 1),
            self.counts[word_mask],
            self.sizes[text_mask],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1], axis=-1)

    def fit(
        self, allowed: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages; return the proportions and log likelihoods."""
        proportions = (allowed / allowed.sum(axis=0)).astype("f4")
        for _ in range(iterations):
            joint = self.likelihoods * np.repeat(proportions, self.sizes, axis=1)
            marginal = joint.sum(axis=0)
            expected = self.sums(np.multiply(joint, self.counts / marginal, out=joint))
            proportions = np.maximum(expected / expected.sum(axis=0), 1e-9) * allowed
        return proportions, self.sums(self.counts * np.log(marginal))


def _select_languages(word_stats: _WordLikelihoods) -> np.ndarray:
    """Select languages by penalised likelihood; return proportions (rows) per text (columns)."""
    all_languages = np.ones((len(word_stats.likelihoods), len(word_stats.sizes)), bool)
    ranks = np.argsort(
        np.argsort(-word_stats.fit(all_languages, ITERATIONS)[0], 0, "stable"), 0
    )
    best_proportions, best_likelihood = word_stats.fit(ranks == 0, 1)
    active = np.arange(len(word_stats.sizes))
    for num_languages in range(2, len(ranks) + 1):
        proportions, likelihood = word_stats.fit(
            ranks[:, active] < num_languages, ITERATIONS
        )
        improved = (
            likelihood - best_likelihood
            > PENALTY + np.log(word_stats.sums(word_stats.counts)) / 2
        )
        if not improved.any():
            break
        active = active[improved]
        best_likelihood = likelihood[improved]
        word_stats = word_stats.only(improved)
        best_proportions[:, active] = proportions[:, improved]
    return best_proportions


def _hash_ngrams(
    vocabulary: pa.Array, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte for each n-gram length, and the words' byte offsets.

    Words have a space on both sides. N-grams that are blank or span words map to bucket 0.
    """
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), "")
    )
    letters = _LETTERS.take(np.pad(data, (0, MAX_NGRAM_LENGTH)))
    is_letter = letters != _SPACE
    packed = np.zeros(len(data), np.uint32)
    ngrams = []
    for i in range(MAX_NGRAM_LENGTH):
        packed = packed << 8 | letters[i : i + len(data)]
        if i < 2:
            is_valid = is_letter[: len(data)] | is_letter[i : i + len(data)]
        else:
            is_valid = is_valid & is_letter[i - 1 : i - 1 + len(data)]
        ngrams.append((packed * _HASH_MULTIPLIER >> 32 - bucket_bits) * is_valid)
    return ngrams, offsets


def fit_language_model(docs: DataFrame, bucket_bits: int = 17) -> LanguageModel:
    """Train a model on the full `text` of all documents with a non-null `lang`.

    N-grams are hashed into `2**bucket_bits` buckets per language. Duplicate rows are all counted.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                words = EncodedWords.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams, offsets = _hash_ngrams(words.vocabulary, bucket_bits)
                frequencies = np.repeat(
                    np.bincount(words.codes).astype(float), np.diff(offsets)
                )
                counts = sum(
                    np.bincount(hashes, frequencies, 2**bucket_bits)
                    for hashes in ngrams
                )
                # Always emit bucket 0, so that languages with only blank texts are still included.
                buckets = np.append(0, np.flatnonzero(counts[1:]) + 1)
                columns = [
                    pa.repeat(language, len(buckets)),
                    buckets,
                    counts[buckets].astype(int),
                ]
                yield pa.record_batch(columns, ["lang", "bucket", "count"])

    labelled = texts(docs, lang=col("lang").cast("string")).filter("lang IS NOT NULL")
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, count long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    max_languages = MODEL_WEIGHTS >> bucket_bits
    languages = sorted(
        row.lang for row in totals.filter("bucket = 0").take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer bucket_bits")

    table = totals.filter("bucket > 0").toArrow()
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((2**bucket_bits, len(languages)), np.float32)
    counts[table["bucket"].to_numpy(), language_indices] = table["count"].to_numpy()
    # Unseen n-grams get the same smoothing floor in every language, regardless of corpus size.
    weights = np.log(counts / np.maximum(counts.sum(axis=0), 1) + 0.01 / len(counts))
    weights[0] = 0
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's languages, returning `doc_id`, `lang_pred`, `score`, `proportions`.

    `proportions` maps each selected language to its proportion of the words. `lang_pred` has the
    largest proportion, with ties broken by name, and `score` is that proportion. Texts that are
    null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Predictions depend only on the text, so rows with null or duplicate ids get no special handling.
    """
    broadcast_model = share(docs.sparkSession, model)
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> dict:
        has_letters = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
        proportions = np.zeros((len(batch), len(labels)))
        if len(labels) > 1 and has_letters.any():
            proportions[has_letters, :-1] = broadcast_model.value.shares(
                batch["text"].filter(has_letters)
            )
        selected = proportions > 0
        offsets = sizes_to_offsets(selected.sum(axis=1))
        keys = labels.take(np.nonzero(selected)[1])
        return {
            "lang_pred": labels.take(
                np.where(selected.any(1), proportions.argmax(1), len(labels) - 1)
            ),
            "score": proportions.max(axis=1),
            "proportions": pa.MapArray.from_arrays(
                offsets, keys, proportions[selected]
            ),
        }

    schema = (
        "doc_id long, lang_pred string, score double, proportions map<string, double>"
    )
    # Memory per batch scales with words * languages, so use smaller batches for larger models.
    max_batch_bytes = BATCH_BYTES * 4 // max(4, len(model.languages))
    return map_batches(texts(docs), predict_batch, schema, limit=max_batch_bytes)
