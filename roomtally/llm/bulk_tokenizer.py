"""Vectorized tokenization for operators that only need ids: packing and language-model scoring."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc

from roomtally.llm.batches import get_utf8_buffers, sizes_to_offsets
from roomtally.llm.bpe import Tokenizer

# Each iteration merges one pair per piece, so a longer piece would stall the whole batch.
_MAX_VECTORIZED_LENGTH = 64
_GAP = -1
_SHIFT = 32


class BulkTokenizer(Tokenizer):
    """Produces the same ids as `Tokenizer`, but vectorizes merges over a batch's short pieces."""

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        """The mergeable pairs, each packed into an int64, and their merged ids, sorted by rank."""
        rows = sorted(
            (*rank_and_id, *pair) for pair, rank_and_id in self._merges.items()
        )
        _, merged_ids, left, right = np.array(rows, np.int64).reshape(-1, 4).T
        return pd.Index(left << _SHIFT | right), merged_ids.copy()

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pair_index, merged_ids = self._table
        data, offsets = get_utf8_buffers(pieces)
        symbols = np.take(self._byte_ids, data)
        symbols[offsets[1:] - 1] = np.take(self._last_byte_ids, data[offsets[1:] - 1])
        symbols, bounds = np.insert(symbols, offsets[1:], _GAP), offsets + np.arange(
            len(offsets)
        )
        positions = np.arange(len(symbols))
        no_merge = len(pair_index) << _SHIFT
        prev_pos, next_pos = positions - 1, positions + 1

        def get_priority(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = pair_index.get_indexer(symbols[left] << _SHIFT | symbols[right])
            return np.where(rank < 0, no_merge, rank << _SHIFT | left)

        priorities = np.append(get_priority(positions[:-1], positions[1:]), no_merge)
        is_special = pc.is_in(pieces, pa.array(list(self._special), pa.string()))
        for idx in np.flatnonzero(
            (np.diff(offsets) > _MAX_VECTORIZED_LENGTH) | np.asarray(is_special)
        ):
            ids = np.frombuffer(self._encode_piece(pieces[idx].as_py()), np.int32)
            start, end = bounds[idx : idx + 2]
            symbols[start:end], priorities[start:end] = _GAP, no_merge
            symbols[start : start + len(ids)] = ids

        starts = bounds[:-1]
        while len(starts):
            best = np.minimum.reduceat(priorities, starts)
            starts = starts[best < no_merge]
            best = best[best < no_merge]
            pos = best & (2**_SHIFT - 1)
            removed, left = next_pos[pos], prev_pos[pos]
            right = next_pos[removed]
            symbols[pos], symbols[removed], priorities[removed] = (
                merged_ids[best >> _SHIFT],
                _GAP,
                no_merge,
            )
            next_pos[pos], prev_pos[right] = right, pos
            priorities[left], priorities[pos] = get_priority(left, pos), get_priority(
                pos, right
            )

        is_token = symbols != _GAP
        return symbols[is_token].astype(np.int32), sizes_to_offsets(is_token)[bounds]
