"""Text encoding with the ``tokenizers`` library, using a per-word cache when that produces the same ids."""

import functools
import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hypsomap.llm.batches import Ragged, CachedWordEncoder, find_split_points

_REMEMBERED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 512

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"'))
_IS_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_SEPARABLE = np.outer(_IS_VISIBLE, _IS_SPACE) | np.outer(
    _IS_LETTER, _IS_CLOSING_PUNCTUATION
)


class TextEncoder:
    """A tokenizer built from a JSON string, which encodes without adding special tokens, padding or truncating."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_words = _splits_at_word_ends(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. The array must not contain nulls."""
        return self._memo.encode(texts) if self._by_words else self._encode_each(texts)

    @functools.cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(_find_word_ends, self._encode_words, _REMEMBERED_WORDS)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
            np.int64
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        encoded = [self._ids(text.as_py()) for text in texts]
        return Ragged.of_lengths(np.concatenate(encoded), list(map(len, encoded)))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in batches, then recover the word boundaries from the tokens' byte lengths."""
        texts = words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(words), _WORD_BATCH_SIZE)
        ids = np.concatenate(
            [self._ids(texts[start : start + _WORD_BATCH_SIZE]) for start in starts]
        )
        token_bounds = Ragged.of_lengths(ids, self._token_bytes[ids]).bounds
        word_bounds = Ragged.of_bytes(words).bounds
        if token_bounds[-1] != word_bounds[-1]:
            return self._encode_each(words)
        return Ragged(ids, np.searchsorted(token_bounds, word_bounds))

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a visible character and closing punctuation after a letter. All two-byte
    characters from U+00C0 onwards are visible, and those up to U+00FF are letters, except for U+00D7 and U+00F7.
    """
    split_mask = find_split_points(data, _SEPARABLE)
    lead_offsets = np.flatnonzero((data[:-2] >= 0xC3) & (data[:-2] <= 0xDF))
    is_letter = (
        (data[lead_offsets] == 0xC3)
        & (data[lead_offsets + 1] != 0x97)
        & (data[lead_offsets + 1] != 0xB7)
    )
    split_mask[lead_offsets + 2] = _IS_SPACE[data[lead_offsets + 2]] | (
        is_letter & _IS_CLOSING_PUNCTUATION[data[lead_offsets + 2]]
    )
    return split_mask


def _splits_at_word_ends(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not tokenizer_config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_word_ends(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in tokenizer_config["added_tokens"]
        )
    )
