"""Batch text encoding with the Hugging Face tokenizers library."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets, take_lists
from starloom.llm.texts import WHITE_SPACE, split_words

# Each task's cache of words and token ids is cleared once it exceeds this size.
MEMORY_BYTES = 32 * 1024**2
_ENCODE_BATCH_BYTES = 32 * 1024

# Pipeline of a word-level tokenizer that lower-cases and drops whitespace. With exactly these
# steps, encoding a text is equivalent to concatenating the token ids of its words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))
_IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))

# Flattened lists of token ids, as (values, offsets).
IdLists = tuple[np.ndarray, np.ndarray]


def _flatten_id_lists(id_lists: Iterable[list[int]]) -> IdLists:
    token_ids, offsets = array("I"), [0]
    for id_list in id_lists:
        token_ids.fromlist(id_list)
        offsets.append(len(token_ids))
    return np.frombuffer(token_ids, np.uint32), np.array(offsets)


def _concat_id_lists(first: IdLists, second: IdLists) -> IdLists:
    return np.append(first[0], second[0]), np.append(
        first[1], second[1][1:] + len(first[0])
    )


def _encodes_words_independently(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _prenormalise_texts(texts: list[bytes]) -> list[bytes]:
    """Lower-case ASCII letters and separate them from trailing punctuation, as the tokenizer would.

    Capitals before a non-ASCII byte are left as is, since case affects how combining accents compose.
    """
    joined = b" ".join([*texts, b""])
    original = np.frombuffer(joined, np.uint8)
    next_is_ascii = np.append(original[1:] < 128, True)
    lowered = np.where(next_is_ascii, np.frombuffer(joined.lower(), np.uint8), original)
    is_letter = np.frombuffer(joined.translate(_IS_LETTER), bool)
    is_punctuation = np.frombuffer(joined.translate(_IS_PUNCTUATION), bool)
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    spaced = np.insert(lowered, split_points, ord(" ")).tobytes()
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return [
        spaced[start:stop]
        for start, stop in pairwise(offsets + np.searchsorted(split_points, offsets))
    ]


class Encoder:
    """Encode texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer is known to encode words independently, each distinct word is encoded once and
    cached, which is several times faster. Any other tokenizer is given the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._by_word = _encodes_words_independently(config)
        self._added = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: list[bytes]) -> IdLists:
        """Return the token ids of each text, in input order."""
        needs_full_text = np.array([self._needs_whole(text) for text in texts], bool)
        word_level_ids = self._encode_words(
            [texts[i] for i in np.flatnonzero(~needs_full_text)]
        )
        if not needs_full_text.any():
            return word_level_ids
        full_text_ids = _flatten_id_lists(
            self._ask([texts[i] for i in np.flatnonzero(needs_full_text)])
        )
        input_order = np.argsort(np.argsort(needs_full_text, kind="stable"))
        return take_lists(*_concat_id_lists(word_level_ids, full_text_ids), input_order)

    def _needs_whole(self, text: bytes) -> bool:
        return not self._by_word or any(map(text.lower().__contains__, self._added))

    def _ask(self, texts: list[bytes]) -> Iterator[list[int]]:
        """Run the tokenizer in small batches, since its ``Encoding`` objects use a lot of memory."""
        batch_ids = (
            np.cumsum(np.fromiter(map(len, texts), np.int64) + 8) // _ENCODE_BATCH_BYTES
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
        ):
            decoded = [text.decode(errors="replace") for text in texts[start:stop]]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield encoding.ids

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array(
            [], pa.large_binary()
        ), _flatten_id_lists([])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return their indices in the cache."""
        # Lower-case ASCII words can go straight to the model, as no earlier step changes them.
        is_plain = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        token_lists = map(
            self._tokenizer.model.tokenize,
            plain_words.cast(pa.large_string()).to_numpy(False),
        )
        plain_ids = ([token.id for token in tokens] for tokens in token_lists)
        new_ids = _flatten_id_lists(
            chain(plain_ids, self._ask(other_words.to_numpy(False).tolist()))
        )
        cache_indices = len(self._known_words) + np.argsort(
            np.argsort(~is_plain, kind="stable")
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, plain_words, other_words]
        )
        self._known_ids = _concat_id_lists(self._known_ids, new_ids)
        return cache_indices

    def _encode_words(self, texts: list[bytes]) -> IdLists:
        words = split_words(_prenormalise_texts(texts), WHITE_SPACE)
        if (
            sum(cached.nbytes for cached in (self._known_words, *self._known_ids))
            > MEMORY_BYTES
        ):
            self._forget()
        codes = pc.index_in(self._known_words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_hits = np.flatnonzero(codes >= 0)
        cache_indices[codes[cache_hits]] = cache_hits
        is_new = cache_indices < 0
        cache_indices[is_new] = self._learn(words.distinct.filter(is_new))
        token_ids, offsets = take_lists(
            *take_lists(*self._known_ids, cache_indices), words.codes
        )
        return token_ids, offsets[words.bounds]
