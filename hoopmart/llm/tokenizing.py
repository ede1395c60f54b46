"""Tokenization with a `tokenizers` file, cached so that each distinct word is encoded once."""

import json
import os
import string
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hoopmart.llm.memo import WordCache
from hoopmart.llm.tokens import get_bytes_and_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_WORDS = 4096

# Lookup table of the bytes that can start a whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, name)


class Encoder:
    """Encodes texts without special tokens, treating any in the input as ordinary text.

    Stores the tokenizer file's contents, so it can be broadcast to executors that lack the file.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words_are_independent = _uses_byte_level_pretokenizer(
            json.loads(self._definition)
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._ids_of)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._words_are_independent:
            is_boundary[_find_safe_split_points(data, starts_text=is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._memo(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        encoded_batches = map(
            self._encode_each, batched(words.to_pylist(), ENCODE_BATCH_WORDS)
        )
        return pa.array(chain.from_iterable(encoded_batches), pa.large_binary())

    def _encode_each(self, words: tuple[str, ...]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


def _find_safe_split_points(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level regex always splits, regardless of context.

    These are the last space or newline before a visible character, a visible character after a
    newline, and a period or comma after a letter.
    """
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        ~(IS_WHITESPACE_LEAD_BYTE[data[separators + 1]] | starts_text[separators + 1])
    ]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    line_starts = separators[data[separators] == ord("\n")] + 1
    return np.concatenate(
        [separators, line_starts, before_punct[IS_LETTER[data[before_punct]]] + 1]
    )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether splitting on the byte-level regex is the tokenizer's only preprocessing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
