"""Word splitting shared by the operators that compare or score words.

Words are runs of ASCII letters and digits and of any non-ASCII characters;
A-Z are lower-cased.  Working on UTF-8 bytes keeps this to one table lookup per
byte, and every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations


def _word_byte(code: int) -> int:
    if 65 <= code <= 90:
        return code + 32
    if code >= 128 or 48 <= code <= 57 or 97 <= code <= 122:
        return code
    return 32


WORD_BYTES = bytes(_word_byte(code) for code in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8; a null text has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []
