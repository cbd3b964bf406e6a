"""Loading a ``tokenizers`` vocabulary and encoding texts with it inside tasks."""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from wreckoner.errors import InputError
from wreckoner.llm.arrays import to_binary_column
from wreckoner.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# A byte-level vocabulary spells the bytes that don't print as the characters from U+0100 on.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def read_tokenizer_definition(path: str | None = None) -> str:
    """The JSON of a tokenizer file, by default the byte-level BPE in ``$TOKENIZER_DIR``.

    It is sent along with the job, so only the submitting machine needs the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a tokenizer file, or set TOKENIZER_DIR to the folder of one"
            )
        path = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that encodes whole texts, whatever lengths its file asks for."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class EncodedBatch(NamedTuple):
    """The tokens of some texts end to end, and the n + 1 ``bounds`` of each text's tokens.

    ``offsets`` has each token's (start, end), in characters of the texts laid end to end.
    """

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


class TextEncoder:
    """Gives each text the ids of ``Tokenizer.encode`` without special tokens added.

    A byte-level BPE never merges across the end of a word or a special token, so it encodes each
    distinct word once, which is several times faster. Other tokenizers encode a text in one piece.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._added = self._tokenizer.get_added_tokens_decoder()
        markers = [token.content for token in self._added.values()]
        self._words = WordCache(
            partial(_encode_words, self._tokenizer), TOKEN_ID_DTYPE, markers
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if not self._splits_at_words():
            return [_encode(self._tokenizer, text) for text in texts.to_pylist()]
        return to_binary_column(*self._words(texts)).to_pylist()

    def with_offsets(self, texts: pa.Array) -> EncodedBatch:
        """The tokens of one or more texts, with the characters that each has a byte of."""
        if not self._splits_at_words():
            return _encode_with_offsets(self._tokenizer, texts.to_pylist())
        ids, bounds = self._words(texts)
        begun, touched = self._characters
        ends = np.cumsum(begun[ids])
        return EncodedBatch(ids, np.column_stack([ends - touched[ids], ends]), bounds)

    @cached_property
    def _characters(self) -> np.ndarray:
        """Two rows by id: the characters that begin in the token, and those it has a byte of."""
        vocabulary = self._tokenizer.get_vocab()
        only_first_bytes = dict.fromkeys(map(ord, _BYTE_TO_UNICODE[0x80:0xC0]))
        counts = np.zeros((2, max(vocabulary.values()) + 1), dtype=np.int64)
        begun = np.array(
            [len(token.translate(only_first_bytes)) for token in vocabulary]
        )
        continued = np.array(
            [ord(token[0]) in only_first_bytes for token in vocabulary]
        )
        counts[:, list(vocabulary.values())] = begun, begun + continued
        for number, token in self._added.items():
            counts[:, number] = len(token.content)
        return counts

    def _splits_at_words(self) -> bool:
        splitter = self._tokenizer.pre_tokenizer
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in self._added.values()
            )
        )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


def _encode_with_offsets(tokenizer: Tokenizer, texts: list[str]) -> EncodedBatch:
    ids, offsets, before = [], [], 0
    for text in texts:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        offsets.append(before + np.array(encoding.offsets, np.int64).reshape(-1, 2))
        before += len(text)
    return EncodedBatch(
        np.concatenate(ids), np.concatenate(offsets), np.cumsum([0, *map(len, ids)])
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """A run of one- and two-byte letters needs no splitting, so it goes straight to merging."""
    merge = tokenizer.model.tokenize
    for word in words:
        text = word.decode()
        if text.removeprefix(" ").isalpha() and (text.isascii() or max(word) < 0xE0):
            spelled, _ = codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)
            yield array("I", [token.id for token in merge(spelled)]).tobytes()
        else:
            yield _encode(tokenizer, text)
