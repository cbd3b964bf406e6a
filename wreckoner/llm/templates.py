"""Tokenise text into templates in which numbers, names and units are typed slots."""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# ``value`` is the hash of the case-folded word. ``shape`` is its slot type, or else the same hash.
WORD_DTYPE = np.dtype([("value", "<u8"), ("shape", "<u8")])
NUMBER, NAME, UNIT = 1, 2, 3

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Plurals in "s" also match.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year mph kph
    $ € £ ¥ cent dollar euro yen rupee % percent ° degree
""".split()
# Common sentence-initial English words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before both but by calculate can compute determine did do does
    during each every find for from given he her his how i if in is it its let my no not of on or
    our she since so some suppose that the their then there these they this those to was we were
    what when where which while who why with you your
""".split()

_SLOT_BY_TOKEN = {
    **dict.fromkeys([*UNITS, *(unit + "s" for unit in UNITS)], UNIT),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(SENTENCE_OPENERS),
}
# Kana and Han characters are written without spaces, so each is treated as a separate word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}$€£¥%°]"
)


def slot_type(token: str) -> int | None:
    """Classify a token as ``NUMBER``, ``UNIT``, ``NAME`` (other capitalised words) or None."""
    if token[0].isdecimal():
        return NUMBER
    return _SLOT_BY_TOKEN.get(token.casefold(), NAME if token[:2].istitle() else None)


def canonical_words(pieces: list[bytes]) -> Iterator[bytes]:
    """Encode each UTF-8 chunk as packed ``WORD_DTYPE`` records, dropping punctuation and spacing."""
    for piece in pieces:
        words = []
        for token in _TOKEN_PATTERN.findall(
            unicodedata.normalize("NFKC", piece.decode())
        ):
            token_hash = xxh3_64_intdigest(token.casefold().encode())
            words.append(struct.pack("<QQ", token_hash, slot_type(token) or token_hash))
        yield b"".join(words)
