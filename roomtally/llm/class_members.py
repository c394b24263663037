"""The second factor of a class-based output layer: the probability of a subword given its class."""

from __future__ import annotations

import numpy as np


class ClassSubwordModel:
    """A bigram model of the next subword within its class, with absolute discounting.

    `counts`, `probs` and `classes` give each id's count, unigram probability and class. Each bigram
    count is discounted by one, and the freed mass is distributed by unigram frequency. Until
    bigrams are learned, only unigram frequency is used. Probabilities within a class sum to one.

    A bigram adds its `lift` to the log probability. Lifts among the `num_frequent` most frequent ids
    are stored in a dense table. The rest may not fit in memory, so the caller must add them.
    """

    def __init__(
        self,
        counts: np.ndarray,
        probs: np.ndarray,
        classes: np.ndarray,
        num_frequent: int,
    ) -> None:
        self.paired_ids = np.argsort(-counts, kind="stable")[:num_frequent]
        self.classes = classes
        self.class_share = np.bincount(classes, probs)
        self._counts = counts
        self._freed = counts
        self._share = probs
        self._log_share = np.log(probs / self.class_share[classes]).astype(np.float32)
        # Slot 0 is shared by all ids outside `paired_ids` and has zero lift.
        self._slot = np.zeros(len(counts), np.intp)
        self._pair_lift = np.zeros((1, 1), np.float32)
        self._class_lift = np.zeros((len(counts), len(self.class_share)), np.float32)

    def learn(
        self,
        prev_ids: np.ndarray,
        next_ids: np.ndarray,
        counts: np.ndarray,
        tail_counts: np.ndarray | None = None,
    ) -> None:
        """Fit the model to the counts of the distinct bigrams among `paired_ids`.

        `tail_counts` sums the discounted counts of all other bigrams, by previous id and next class.
        """
        discounted = (
            np.zeros(self._class_lift.shape)
            if tail_counts is None
            else tail_counts.astype(float)
        )
        np.add.at(discounted, (prev_ids, self.classes[next_ids]), counts - 1)
        self._freed = np.maximum(self._counts - discounted.sum(axis=1), 1)
        self._class_lift = np.log1p(
            discounted / self._freed[:, None] / self.class_share
        ).astype("f4")
        num_slots = len(self.paired_ids) + 1
        self._slot[self.paired_ids] = np.arange(1, num_slots)
        self._pair_lift = np.zeros((num_slots, num_slots), np.float32)
        self._pair_lift[self._slot[prev_ids], self._slot[next_ids]] = self.lift(
            prev_ids, next_ids, counts
        )

    def lift(
        self, prev_ids: np.ndarray, next_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the amount each bigram adds to the natural log probability of its second id."""
        return np.log1p((counts - 1) / self._freed[prev_ids] / self._share[next_ids])

    def outside_table(self, ids: np.ndarray) -> np.ndarray:
        """Return the start positions of the bigrams in `ids` that the dense table does not cover."""
        is_uncovered = (self._slot == 0).take(ids)
        return np.flatnonzero(is_uncovered[:-1] | is_uncovered[1:])

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the within-class log probabilities for every row of `tokens` except the first."""
        slots = self._slot.take(tokens)
        targets = tokens[1:]
        pair_idx = slots[:-1] * len(self._pair_lift) + slots[1:]
        class_idx = tokens[:-1] * len(self.class_share) + self.classes.take(targets)
        lift = self._pair_lift.take(pair_idx) - self._class_lift.take(class_idx)
        return self._log_share.take(targets) + lift
