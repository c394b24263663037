"""A small causal self-attention language model over subword ids, with manual backpropagation.

Each text is split into sliding windows of `window` tokens that advance by `stride`. Only the last
`stride` positions of a window predict their next token; earlier positions overlap the previous
window and provide context. Every token is therefore scored exactly once, and always with context.

The model has one layer with one head, so the key and value projections are folded into the query
and output matrices. A full-vocabulary softmax would cost a hundred times as much as the rest of
the model, so the output is factored: the network predicts a class of similarly spelled subwords,
and `ClassSubwordModel` predicts the subword within that class from corpus counts.

Windows are the first array axis, so attention is a batch of small matrix multiplications. NumPy is
slow to sum or broadcast along a short last axis, so those sums multiply by a matrix of ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roomtally.llm.batches import sizes_to_offsets
from roomtally.llm.class_members import ClassSubwordModel

# Attention scores are clipped to this range so that their exponentials fit in a float32.
_SCORE_RANGE = 30.0
# Scoring batch size, chosen to fit the CPU cache. It does not affect the scores.
_SCORED_WINDOWS = 1000


@dataclass(frozen=True)
class ModelSettings:
    """Model dimensions and training hyperparameters. Per-token cost grows with each dimension.

    Training runs `epochs` passes over the training text, each with `rounds` rounds of parameter
    averaging. Every subword in the training text gets its own embedding unless `embeddings` sets
    the table size. Bigrams among the `paired` most frequent subwords are broadcast and all others
    are looked up with a join, so `paired` does not affect the scores.
    """

    width: int = 8
    window: int = 16
    stride: int = 12
    classes: int = 16
    embeddings: int | None = None
    paired: int = 2048
    batch_windows: int = 512
    learning_rate: float = 0.03
    rounds: int = 4
    epochs: int = 1
    seed: int = 0


class Windows(NamedTuple):
    """A batch of windows: token ids (plus the next token), target mask and source text indices."""

    tokens: np.ndarray
    present: np.ndarray
    owners: np.ndarray


class _Weights(NamedTuple):
    embedding: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Activations(NamedTuple):
    rows: np.ndarray
    inputs: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    total_attention: np.ndarray
    context: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray
    answers: np.ndarray


class AttentionModel:
    """A language model over a vocabulary. `counts` has an extra entry for the end-of-text token.

    Before training, it predicts unigram frequencies. `parameters` packs all weights into one matrix
    of `width` columns, so that replicas can be averaged row by row.
    """

    def __init__(
        self,
        vocab: list[str],
        word_end: str,
        counts: np.ndarray,
        settings: ModelSettings,
    ) -> None:
        if not 0 < settings.stride < settings.window:
            raise ValueError(
                "Windows must overlap: the stride has to be less than the window"
            )
        self.settings, self.end_id = settings, len(vocab)
        probs = (counts + 0.1) / (counts + 0.1).sum()
        sort_keys = [(subword.endswith(word_end), subword) for subword in [*vocab, ""]]
        sorted_ids = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        self._class = np.empty(len(sort_keys), np.intp)
        midpoints = np.cumsum(probs[sorted_ids]) - probs[sorted_ids] / 2
        self._class[sorted_ids] = midpoints * settings.classes
        self._class = np.unique(self._class, return_inverse=True)[1]
        self.members = ClassSubwordModel(counts, probs, self._class, settings.paired)
        class_probs = self.members.class_share
        # Ids absent from the training data cannot be learned, so they share the last embedding.
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        num_seen = np.count_nonzero(counts)
        num_embeddings = settings.embeddings or int(num_seen) + 1
        self._row = np.minimum(ranks, num_seen) % num_embeddings

        width = settings.width
        window = settings.window
        num_classes = len(class_probs)
        distances = np.arange(window - settings.stride, window)[:, None] - np.arange(
            window
        )
        self._causal = distances >= 0
        self._back = np.maximum(distances, 0)
        self._cells = np.arange(num_embeddings * width).reshape(-1, width)
        self._shapes = [
            (num_embeddings, width),
            (width, width),
            (window,),
            (2, num_classes, width),
            (num_classes, 1),
        ]
        self._bounds = sizes_to_offsets(list(map(math.prod, self._shapes))).tolist()
        shape = (math.ceil(self._bounds[-1] / width), width)
        self.parameters = (
            np.random.default_rng(settings.seed).normal(0, 0.1, shape).astype("f4")
        )
        weights = self._named(self.parameters)
        weights.distance[:] = -0.5 * np.abs(np.arange(window) - 1)
        weights.output[:], weights.bias[:, 0] = 0, np.log(class_probs)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, batch_size: int = 0
    ) -> Iterator[Windows]:
        """Yield batches of sliding windows, interleaved so each batch draws from across the input."""
        window = self.settings.window
        stride = self.settings.stride
        pad_len = window - stride + 1
        num_targets = np.diff(offsets) + 1
        # End tokens separate the texts: the first is a target, and all are context for the next text.
        padding = np.full(window, self.end_id, ids.dtype)
        parts = [
            part
            for text in np.split(ids, offsets[1:-1])
            for part in (padding[:pad_len], text)
        ]
        views = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([*parts, padding]), window + 1
        )

        window_counts = -(-num_targets // stride)
        text_idx = np.repeat(np.arange(len(num_targets)), window_counts)
        consumed = (
            np.arange(len(text_idx)) - sizes_to_offsets(window_counts)[text_idx]
        ) * stride
        starts = offsets[text_idx] + text_idx * pad_len + consumed
        remaining = num_targets[text_idx] - consumed
        num_batches = math.ceil(
            len(text_idx) / (batch_size or self.settings.batch_windows)
        )
        prefix_masks = np.tri(stride + 1, stride, -1, bool)
        for batch_idx in range(num_batches):
            batch_slice = slice(batch_idx, None, num_batches)
            target_mask = prefix_masks.take(remaining[batch_slice], axis=0, mode="clip")
            yield Windows(
                views[starts[batch_slice]].astype(np.intp),
                target_mask,
                text_idx[batch_slice],
            )

    def log_probabilities(self, batch: Windows) -> np.ndarray:
        """Return the natural log probability of each target in each window, or 0 where masked."""
        acts = self._forward(self._named(self.parameters), batch)
        class_logp = np.log(
            np.maximum(acts.odds.take(acts.answers) / acts.total_odds, 1e-30)
        )
        subword_logp = self.members.log_probabilities(
            batch.tokens.T[-self.settings.stride - 1 :]
        ).T
        return (class_logp.reshape(subword_logp.shape) + subword_logp) * batch.present

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, including its end token.

        Excludes the lifts of bigrams outside the broadcast table, which the caller adds by a join.
        """
        totals = np.zeros(len(offsets) - 1)
        for batch in self.windows(ids, offsets, _SCORED_WINDOWS):
            window_scores = self.log_probabilities(batch).sum(axis=1)
            totals += np.bincount(batch.owners, window_scores, len(totals))
        return totals / math.log(10)

    def trained(self, batches: Iterable[Windows], lr: float) -> tuple[np.ndarray, int]:
        """Run one Adam step per batch and return the new parameters and the window count."""
        parameters = self.parameters.copy()
        num_windows = 0
        # Decayed sums of the gradients and their squares; `correction` turns them into averages.
        grad_sums = np.zeros_like(parameters)
        sq_sums = np.zeros_like(parameters)
        for step, batch in enumerate(batches, start=1):
            buf = self.gradient(parameters, batch)
            # The epsilon keeps the sums of unused rows from decaying into slow denormal floats.
            buf += 1e-15
            grad_sums *= 0.9
            grad_sums += buf
            sq_sums *= 0.99
            sq_sums += np.square(buf, out=buf)
            np.add(np.sqrt(sq_sums, out=buf), 0.01, out=buf)
            correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters -= np.multiply(
                np.divide(grad_sums, buf, out=buf), lr * correction, out=buf
            )
            num_windows += len(batch.tokens)
        return parameters, num_windows

    def gradient(self, parameters: np.ndarray, batch: Windows) -> np.ndarray:
        """Return the gradient of the batch's negative log likelihood, shaped like `parameters`."""
        weights, (num_windows, stride) = self._named(parameters), batch.present.shape
        acts = self._forward(weights, batch)
        gradient = np.zeros_like(parameters)
        grads = self._named(gradient)
        window = self.settings.window
        width = self.settings.width

        d_logits = acts.odds
        target_mask = batch.present.ravel()
        d_logits *= target_mask / acts.total_odds
        d_logits.ravel()[acts.answers] -= target_mask
        grads.output[:] = d_logits @ acts.current, d_logits @ acts.context
        grads.bias[:] = _row_sums(d_logits, 1)
        d_current, d_context = d_logits.T @ weights.output
        d_context /= acts.total_attention

        d_context_3d = d_context.reshape(acts.queries.shape)
        d_scores = d_context_3d @ acts.keys
        d_scores -= _row_sums(d_context * acts.context, window).reshape(d_scores.shape)
        d_scores *= acts.attention
        np.add.at(grads.distance, self._back, d_scores.sum(axis=0))
        d_inputs = acts.attention.mT @ d_context_3d
        d_inputs += d_scores.mT @ acts.queries

        d_queries = (d_scores @ acts.inputs).reshape(-1, width)
        grads.query[:] = acts.current.T @ d_queries
        d_current += d_queries @ weights.query.T.copy()
        d_inputs[:, -stride:] += d_current.reshape(num_windows, stride, width)
        np.add.at(
            grads.embedding.ravel(),
            self._cells.take(acts.rows, axis=0).ravel(),
            d_inputs.ravel(),
        )
        return gradient

    def _forward(self, weights: _Weights, batch: Windows) -> _Activations:
        (num_windows, stride), width = batch.present.shape, self.settings.width
        rows = self._row.take(batch.tokens[:, :-1])
        inputs = weights.embedding.take(rows, axis=0)
        # Small matmuls take three times as long when the right operand is a transposed view.
        keys = inputs.mT.copy()
        current = inputs[:, -stride:].reshape(-1, width)
        queries = (current @ weights.query).reshape(num_windows, stride, width)

        # Leave the attention weights unnormalized: dividing the context by their sum is cheaper.
        attention = queries @ keys
        np.exp(
            attention.clip(-_SCORE_RANGE, _SCORE_RANGE, out=attention), out=attention
        )
        attention *= np.where(self._causal, np.exp(weights.distance)[self._back], 0)
        total_attention = _row_sums(attention.reshape(len(current), -1), width)
        context = (attention @ inputs).reshape(-1, width)
        context /= total_attention

        odds = weights.output[0] @ current.T
        odds += weights.output[1] @ context.T
        odds += weights.bias
        odds -= odds.max(axis=0)
        np.exp(odds, out=odds)
        target_classes = self._class.take(batch.tokens[:, -stride:]).ravel()
        target_idx = target_classes * len(target_classes) + np.arange(
            len(target_classes)
        )
        layer_acts = (
            rows,
            inputs,
            keys,
            current,
            queries,
            attention,
            total_attention,
            context,
        )
        return _Activations(*layer_acts, odds, odds.sum(axis=0), target_idx)

    def _named(self, parameters: np.ndarray) -> _Weights:
        flat = parameters.ravel()
        layout = zip(self._bounds, self._bounds[1:], self._shapes)
        return _Weights(
            *[flat[start:end].reshape(shape) for start, end, shape in layout]
        )


def _row_sums(matrix: np.ndarray, num_cols: int) -> np.ndarray:
    """Return the sum of each row, repeated across `num_cols` columns."""
    return matrix @ np.ones((matrix.shape[1], num_cols), matrix.dtype)
