"""Byte-pair encoding and decoding with a byte-level vocabulary in the `tokenizers` JSON format.

The file's normalizer and pre-tokenizer split a text into pieces. Each piece starts as a doubly
linked list of bytes. A priority queue orders candidate merges by rank; entries invalidated by an
earlier merge are skipped when popped, so a piece of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from roomtally.llm.batches import (
    EncodedWords,
    get_utf8_buffers,
    map_batches,
    pack_arrays,
    share,
    unpack_arrays,
)
from roomtally.llm.documents import texts

DEFAULT_VOCAB_FILE = "word_bpe_49k.json"
# Limits of the per-worker LRU cache of encoded pieces: entry count and piece length in characters.
CACHED_PIECES, CACHED_LENGTH = 2**19, 32

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHAR = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
# Most words are Latin letters with optional trailing punctuation, and only need lowercasing.
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-įı-ž]+[{re.escape(_PUNCTUATION)}]*$"
_MERGED_SENTINEL = -1


def merge(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply merges, given as `(left, right): (rank, result)`, lowest rank and leftmost first."""
    length = len(symbols)
    symbols = [*symbols, _MERGED_SENTINEL]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 2))
    pairs = enumerate(pairwise(symbols))
    queue = [(*merges[pair], pos, pair) for pos, pair in pairs if pair in merges]
    heapify(queue)
    while queue:
        _, merged, pos, pair = heappop(queue)
        right = next_pos[pos]
        if (symbols[pos], symbols[right]) != pair:
            continue
        symbols[pos], symbols[right] = merged, _MERGED_SENTINEL
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if (pair := (symbols[left], merged)) in merges:
            heappush(queue, (*merges[pair], left, pair))
        if (pair := (merged, symbols[right])) in merges:
            heappush(queue, (*merges[pair], pos, pair))
    return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


class Tokenizer:
    """A BPE tokenizer loaded from `path`, by default `DEFAULT_VOCAB_FILE` in `$TOKENIZER_DIR`.

    Special tokens are never added, but are recognized when they appear in the text. Truncation and
    padding are never applied.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
        )
        spec_json = vocab_path.read_text("utf-8")
        spec = json.loads(spec_json)
        model = spec["model"]
        decoders = _get_steps_by_type(spec["decoder"])
        pre_tokenizers = _get_steps_by_type(spec["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in pre_tokenizers
            or set(decoders) - {"ByteLevel"}
        ):
            raise ValueError("Only byte-level BPE vocabularies are supported")

        hf_tokenizer = tokenizers.Tokenizer.from_str(spec_json)
        vocab = model["vocab"]
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.word_end: str = model["end_of_word_suffix"] or ""
        alphabet = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_CHAR)
        self._byte_ids = [vocab[char] for char in alphabet]
        self._last_byte_ids = [vocab[char + self.word_end] for char in alphabet]
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._restores_bytes = bool(decoders)
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._splits_plainly = self._pieces("Über,.") == ["über", ",."]

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a flat array of token ids and per-text offsets."""
        if self.word_end:
            return self.encode_words(EncodedWords.of(batch))
        pieces = EncodedWords.listed(self._split(batch))
        return pieces.expand(*self._encode_pieces(pieces.vocabulary))

    def encode_words(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, for texts already split into words with whitespace discarded."""
        split_fn = self._split_words if self._splits_plainly else self._split
        pieces = EncodedWords.listed(split_fn(words.vocabulary))
        return words.expand(*pieces.expand(*self._encode_pieces(pieces.vocabulary)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to texts with the ByteLevel decoder, if any, or else join tokens with spaces."""
        tokens = pa.ListArray.from_arrays(offsets, self.strings.take(ids))
        if not self._restores_bytes:
            return pc.binary_join(tokens, " ")
        joined = pc.binary_join(tokens, "").to_pylist()
        raw_bytes = (text.translate(_CHAR_TO_BYTE).encode("latin-1") for text in joined)
        return pa.array(
            [data.decode(errors="replace") for data in raw_bytes], pa.string()
        )

    def _pieces(self, text: str) -> list[str]:
        if text in self._special:
            return [text]
        if len(parts := self._around_special.split(text)) > 1:
            return [piece for part in parts for piece in self._pieces(part)]
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _split(self, batch: pa.Array) -> pa.ListArray:
        return pa.array(
            list(map(self._pieces, batch.to_pylist())), pa.list_(pa.string())
        )

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Like `_split`, with a vectorized fast path for letters plus trailing punctuation."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        data, offsets = get_utf8_buffers(plain_words)
        piece_offsets = np.repeat(offsets, 2)[:-1]
        piece_offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(plain_words, _PUNCTUATION)
        ).to_numpy()
        pieces = pc.utf8_lower(pack_arrays(data, piece_offsets).view(pa.string()))
        pairs = pa.ListArray.from_arrays(np.arange(0, len(piece_offsets), 2), pieces)
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([pairs, self._split(words.filter(~is_plain))]).take(
            order
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cached = self._known_piece
        uncached = self._encode_piece
        strings = pieces.to_numpy(zero_copy_only=False)
        packed = [
            cached(piece) if len(piece) <= CACHED_LENGTH else uncached(piece)
            for piece in strings
        ]
        return unpack_arrays(packed, np.int32)

    @cached_property
    def _known_piece(self) -> Callable[[str], bytes]:
        return lru_cache(CACHED_PIECES)(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        if piece in self._special:
            return array("i", [self._special[piece]]).tobytes()
        data = piece.encode()
        symbols = [
            *map(self._byte_ids.__getitem__, data[:-1]),
            self._last_byte_ids[data[-1]],
        ]
        return array("i", merge(symbols, self._merges)).tobytes()


def _get_steps_by_type(stage: dict | None) -> dict[str, dict]:
    """Return the steps of a tokenizer pipeline stage, keyed by type."""
    if stage is None:
        return {}
    steps = stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    return {step["type"]: step for step in steps}


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into a row of `doc_id`, `ids` and, optionally, the `decoded` text.

    Null or empty text has no ids and decodes to an empty string. No shuffle is required.
    """
    tokenizer_bc = share(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = tokenizer_bc.value.encode(batch["text"])
        decoded = tokenizer_bc.value.decode(ids, offsets) if with_decoded else None
        return {"ids": pa.ListArray.from_arrays(offsets, ids), "decoded": decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(texts(docs), encode_batch, schema)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `doc_id` and `ids` into `doc_id` and `text`, skipping null and unknown token ids."""
    tokenizer_bc = share(encoded_df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids.values.to_numpy(), ids.offsets.to_numpy())

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(tokenizer.strings) - 1)
    )
    return encoded_df.select(
        "doc_id", decode_ids(coalesce(valid_ids, F.array())).alias("text")
    )
