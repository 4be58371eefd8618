"""Text encoding with a tokenizer from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wellspark.llm.arrays import lengths_to_offsets
from wellspark.llm.texts import (
    TextArray,
    from_utf8_bytes,
    text_or_empty,
    iter_text_slices,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# A task's cache of encoded words is cleared once it exceeds this size.
CACHE_BYTES = 48 << 20
ENCODE_BATCH_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 19
_PIECES_PER_CALL = 64


def read_tokenizer_json(path: str | None = None) -> str:
    """Read the tokenizer JSON to send to executors, from ``TOKENIZER_DIR`` by default."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return file.read_text(encoding="utf-8")


def count_tokens(tokenizer_path: str | None = None, name: str = "text") -> Column:
    """Count tokens in a text column without truncation or special tokens. Null counts as 0."""
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            for row_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES):
                yield pa.array(encoder.count(texts[row_slice]))

    return F.arrow_udf(count, "long")(text_or_empty(name))


class Encoder:
    """Caching encoder whose output matches tokenizing full texts without adding special tokens.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split at
    word boundaries and each distinct piece is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _get_token_byte_lengths(config) if _is_plain_byte_bpe(config) else None
        )
        self._forget()

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        cache_indices, offsets = self._known_pieces(texts)
        return self._ids.take(cache_indices).flatten().to_numpy(), self._lengths(
            cache_indices, offsets
        )

    def count(self, texts: TextArray) -> np.ndarray:
        return self._lengths(*self._known_pieces(texts))

    def _lengths(self, pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(self._ids.value_lengths().to_numpy()[pieces])[offsets]
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _known_pieces(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pieces and return their cache indices and each text's piece offset."""
        data, offsets = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[:-1] = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_utf8_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        return cache_indices[pieces.indices.to_numpy()], np.searchsorted(
            boundaries, offsets
        )

    def _remember(self, distinct_pieces: pa.Array) -> np.ndarray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Arrow builds its hash table from the second array, which is the smaller one.
        match_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids = [
            self._encode_pieces(misses[chunk])
            for chunk in iter_text_slices(misses, _BYTES_PER_CALL)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            return self._call_tokenizer(pieces)
        # Per-call overhead exceeds the cost of encoding a word, so concatenate words at valid
        # boundaries, then use byte lengths to map the token ids back to each word.
        data, offsets = to_utf8_bytes(pieces)
        should_split = ~np.append(_find_word_boundaries(data), False)[offsets]
        should_split[::_PIECES_PER_CALL] = True
        ids = self._call_tokenizer(
            from_utf8_bytes(data, offsets[should_split])
        ).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _call_tokenizer(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that each byte is in one token and no token spans a ``_find_word_boundaries`` split."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or delimiter in token["content"]
            for token in config["added_tokens"]
            for delimiter in " \n.,"
        )
    )


def _get_token_byte_lengths(config: dict) -> np.ndarray:
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed after a visible character, and each period or comma after a-z."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three starting with E1-E3.
    after_visible = (lag1 > 0x20) & (lag2 != 0xC2) & (lag3 - 0xE1 > 2)
    after_letter = lag1 - ord("a") < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return is_space & after_visible | is_punctuation & after_letter
