"""Batch tokenization using a `tokenizers` file, encoding each distinct word only once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from macroseries.llm.buffers import (
    to_binary_array,
    byte_view,
    split_words,
    concat_lists,
    lengths_to_offsets,
    iter_text_slices,
)

_ENCODE_BATCH_BYTES = 1 << 13
_WORDS_PER_RUN = 256
_CLOSING_PUNCTUATION = "\n.,;:!?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(folder, name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which a byte-level tokenizer always starts a new token.

    These are closing punctuation after an ASCII letter, and spaces after printable ASCII or after
    a two-byte character at or above U+00C0.
    """
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary &= data == 0x20
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    for punctuation_byte in _CLOSING_PUNCTUATION.encode():
        is_boundary[1:] |= after_letter & (data[1:] == punctuation_byte)
    return is_boundary


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges a word with the following space or punctuation, so
    texts are split at those boundaries and each distinct word is encoded once. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(token.content.isascii() for token in added_tokens)
            and not any(
                set(token.content) & {" ", *_CLOSING_PUNCTUATION}
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            encodings = (
                self._ids(text.as_py(), False) for text in texts.cast(pa.large_string())
            )
            return pa.array(encodings, pa.list_(pa.int32()))
        words, offsets = split_words(texts, _find_word_boundaries)
        words = words.dictionary_encode()
        return concat_lists(
            self._encode_words(words.dictionary).take(words.indices), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # For speed, pass adjacent words as a single run when the tokenizer will split them anyway.
        data, word_offsets = byte_view(words)
        is_run_start = ~np.append(_find_word_boundaries(data), False)[word_offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = to_binary_array(data, word_offsets[is_run_start]).cast(pa.large_string())
        chunks = iter_text_slices(runs, _ENCODE_BATCH_BYTES)
        encoded_chunks = [self._ids(runs[chunk].to_pylist(), True) for chunk in chunks]
        ids = np.concatenate([np.empty(0, np.int32), *encoded_chunks])
        # Each character of a byte-level token is one input byte, so token lengths locate word ends.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)
