"""Text normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    substring,
    translate,
    when,
)

UNKNOWN = "unknown"

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
_WHITE_SPACE_CODES = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Latin letters that Unicode doesn't decompose into a base letter and an accent.
STROKED_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "ħ": "h", "ı": "i"}
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its base letter."""
    base_letters = {}
    for letter in (chr(code) for block in _LATIN_BLOCKS for code in block):
        base = unicodedata.normalize("NFD", letter)[0]
        base = STROKED_LETTERS.get(base, base)
        if letter.islower() and base != letter:
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()


def is_ascii(text: Column | str) -> Column:
    """Return true for pure ASCII text, the common case that can skip slower Unicode handling."""
    return length(text) == octet_length(text)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Fast path: most text starts and ends with visible ASCII, and checking for that is much cheaper
    than trimming.
    """
    text = (col(text) if isinstance(text, str) else text).cast("string")
    last_byte = substring(text.cast("binary"), -1, 1)
    can_skip_trim = text.between("!", "\x7f") & last_byte.between(
        lit(b"!"), lit(b"\x7f")
    )
    return when(can_skip_trim, text).otherwise(btrim(text, lit(_WHITE_SPACE)))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is empty after trimming. Null is not considered blank."""
    return trim(text).eqNullSafe("")


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor blank."""
    return coalesce(trim(text), lit("")) != ""


def label(text: Column | str) -> Column:
    """Trim and lowercase text. Null becomes ``unknown``; blank text becomes an empty string."""
    return coalesce(lower(trim(text)), lit(UNKNOWN))


def fold_to_ascii(lower_case_text: Column) -> Column:
    """Strip precomposed and combining accents and expand ligatures. Non-Latin scripts are kept."""
    # translate() deletes characters that have no replacement, which removes the combining accents.
    folded = translate(
        lower_case_text,
        "".join(_BASE_LETTERS) + _COMBINING_ACCENTS,
        "".join(_BASE_LETTERS.values()),
    )
    for ligature, replacement in LIGATURES.items():
        folded = replace(folded, lit(ligature), lit(replacement))
    return folded
