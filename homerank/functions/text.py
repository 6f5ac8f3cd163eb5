"""Text cleaning of listing addresses and towns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming: the Unicode White_Space
# set plus the four ASCII information separators, i.e. what Python's
# ``str.strip()`` removes (no-break space included).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Danish letters and the ASCII spelling used for them, in this order.
DANISH_TRANSLITERATION = [
    ("æ", "ae"), ("ø", "oe"), ("å", "aa"),
    ("Æ", "Ae"), ("Ø", "Oe"), ("Å", "Aa"),
]

# House number used when a street text has no digit at all.
NO_NUMBER_HOUSE_NUMBER = 123


def strip_space(c: Column) -> Column:
    """Trim Unicode white space (no-break space included) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def transliterate_danish(c: Column) -> Column:
    """Replace æ ø å Æ Ø Å by ae oe aa Ae Oe Aa; nothing else changes."""
    out = c
    for letter, ascii_form in DANISH_TRANSLITERATION:
        out = F.replace(out, F.lit(letter), F.lit(ascii_form))
    return out


def comma_split(street: Column, city: Column) -> tuple[Column, Column]:
    """The comma rule: ``"Vej 3, Egå"`` → street ``Vej 3``, city ``Egå``.

    With a comma, the street becomes the text before the first comma and the
    city the text between the first and second comma (or to the end), both
    trimmed.  Without a comma both pass unchanged.
    """
    parts = F.split(street, ",", 3)
    has_comma = F.instr(street, ",") > 0
    new_street = F.when(has_comma, strip_space(F.get(parts, 0))).otherwise(street)
    new_city = F.when(has_comma, strip_space(F.get(parts, 1))).otherwise(city)
    return new_street, new_city


def street_name(street: Column) -> Column:
    """Text before the first ASCII digit, trimmed (the whole text if none)."""
    return strip_space(F.regexp_extract(street, "^([^0-9]*)", 1))


def house_digits(street: Column) -> Column:
    """All ASCII digits from the first one on, joined ("12B 3" → 123), as text
    without leading zeros.  A street without digits gets the fixed number 123."""
    digits = F.regexp_replace(street, "[^0-9]", "")
    return (F.when(digits == "", F.lit(str(NO_NUMBER_HOUSE_NUMBER)))
            .otherwise(F.regexp_replace(digits, "^0+(?=[0-9])", "")))


def house_number(street: Column) -> Column:
    """:func:`house_digits` as a number, null where it needs more than 32 bits."""
    return house_digits(street).try_cast("int")
