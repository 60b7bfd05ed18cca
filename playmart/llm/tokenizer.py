"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.ragged import Ragged
from playmart.llm.words import WHITESPACE

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 * 2**20

_PUNCTUATION = ".,;:!?"

# Normalizers and pre-tokenizers that never merge a word with trailing punctuation or whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_SPLITTING_STEPS = (
    BYTE_LEVEL_WORDS,
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def matches_step(step: dict, *specs: dict) -> bool:
    """Return whether a tokenizer pipeline step has all the settings of at least one spec."""
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _steps(step: dict | None) -> list[dict]:
    return (
        []
        if step is None
        else step.get("normalizers") or step.get("pretokenizers") or [step]
    )


def _encodes_word_by_word(config: dict) -> bool:
    steps = _steps(config["normalizer"]) + _steps(config["pre_tokenizer"])
    added_tokens = config["added_tokens"]
    return (
        any(
            matches_step(step, *_SPLITTING_STEPS)
            for step in _steps(config["pre_tokenizer"])[:1]
        )
        and all(
            matches_step(step, *_SPLITTING_STEPS, *_NEUTRAL_STEPS) for step in steps
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"]) & set(WHITESPACE + _PUNCTUATION)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


@cache
def _letter_suffix_table() -> np.ndarray:
    """Build a lookup table of whether each byte pair ends in a one- or two-byte UTF-8 letter."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        # A lowercased dotted capital I ends in a combining mark, which merges with punctuation.
        table[..., *letter.encode()] = letter.lower().isalpha()
    return table


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at punctuation after a letter, and at whitespace after a letter
    or punctuation.
    """
    data = texts.values
    is_punct = _byte_mask(_PUNCTUATION)
    is_space = _byte_mask(WHITESPACE)
    candidates = np.flatnonzero(data[2:] <= max(_PUNCTUATION.encode()))
    prev2 = data[candidates]
    prev = data[1:][candidates]
    curr = data[2:][candidates]
    after_letter = _letter_suffix_table()[prev2, prev]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates] = (
        is_space[curr] & (after_letter | is_punct[prev]) | is_punct[curr] & after_letter
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    If the tokenizer config guarantees that words are encoded independently, their token ids are
    cached, up to ``CACHE_BYTES``. Otherwise, whole texts are passed to the tokenizer. Broadcast the
    encoder so the file is read only on the driver and each worker's cache persists across tasks.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.vocabulary_size = 1 + max(
            *ids, *(token["id"] for token in config["added_tokens"])
        )
        self.word_by_word = _encodes_word_by_word(config)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_whole(self, texts: list[bytes]) -> list[list[int]]:
        """Encode each text directly, bypassing the cache. Invalid UTF-8 is decoded as U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: Ragged, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, followed by ``end_id`` if one is given."""
        # Allocators retain the previous batch's memory, and workers are reused across many tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        word_bounds = (
            _find_word_boundaries(texts)
            if self.word_by_word
            else np.unique(texts.bounds)
        )
        words = Ragged(texts.values, word_bounds).to_arrow().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        values = ids.values.to_numpy().astype(ID_TYPE, copy=False)
        bounds = ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, texts.bounds)
        ].astype(np.int64)
        if end_id is None:
            return Ragged(values, bounds)
        return Ragged(
            np.insert(values, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        texts = misses.to_numpy(zero_copy_only=False)
        chunks = [self._ids]
        for start in range(0, len(texts), 256):
            chunks.append(
                pa.array(self.encode_whole(texts[start : start + 256]), self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays(chunks)
        token_ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached first, so evict the newest entries.
        cached_bytes = self._words.nbytes + self._ids.nbytes
        if cached_bytes > CACHE_BYTES:
            max_entries = len(self._words) * CACHE_BYTES // cached_bytes
            self._words, self._ids = self._words[:max_entries], self._ids[:max_entries]
        return token_ids
