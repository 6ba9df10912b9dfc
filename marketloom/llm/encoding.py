"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import codecs
import json
import re
import string
import struct
import weakref
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
from tokenizers import Token, Tokenizer

from marketloom.llm.words import WordCache

ID_TYPE = np.dtype("<u4")

# Latin and Cyrillic letters that lowercase to a single letter in any context.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]"
_PLAIN_WORD = re.compile(f"({_LETTER}+)([{re.escape(string.punctuation)}]*)")
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)
# Covers all ASCII whitespace and punctuation, and every letter in _LETTER.
_PROBE_TEXT = " ".join(
    [f"It's{space}a{space}{space}B2.{space}-" for space in string.whitespace]
    + [
        f"{letter} w{letter}rd"
        for letter in re.findall(_LETTER, "".join(map(chr, range(0x500))))
    ]
    + [f"End{punct} end{punct}." for punct in string.punctuation]
)


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer. Its definition file is read once and serialized with the tasks.

    Some byte-level tokenizers discard whitespace and case, so a text's ids are the concatenation of its words' ids.
    This is detected with a probe text. Each distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(config, ensure_ascii=False)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as packed token ids, without adding special tokens."""
        return list(
            map(self._word_by_word if self._goes_by_words else self._whole, texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _tokens_of(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize

    @cached_property
    def _known_words(self) -> WordCache:
        # Avoid a reference cycle so the cache is freed as soon as the task ends.
        encoder = weakref.proxy(self)
        return WordCache(lambda word: encoder._new_word(word))

    @cached_property
    def _goes_by_words(self) -> bool:
        return self._word_by_word(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT.encode()
        )

    def _whole(self, text: bytes) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._known_words.__getitem__, text.split()))

    def _new_word(self, word: bytes) -> bytes:
        """Encode a word on a cache miss. Plain lowercase words skip normalization and pre-tokenization."""
        match = _PLAIN_WORD.fullmatch(word.decode())
        if not match:
            return self._whole(word)
        letters = match[1].lower().encode()
        if letters != word:
            return self._known_words[letters] + self._known_words[match[2].encode()]
        byte_level_word, _ = codecs.charmap_decode(word, "strict", _BYTE_CHARACTERS)
        return _pack_token_ids([token.id for token in self._tokens_of(byte_level_word)])


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
