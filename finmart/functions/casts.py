"""Strict casts from payload field text to mart column types.

Each target type has a value expression and a validity predicate. A field is
valid when it is missing, blank (only white space), or parses under the rule
below; an invalid field is a reject and blocks its tenant's mart rebuild.

* money: a plain decimal (sign, digits, optional point and digits, ASCII
  white space around) or a JSON number, rounded half away from zero to
  cents, below 1e16.
* date: text that begins with a valid ``yyyy-MM-dd``; a time part is ignored.
* integer: optional sign and digits, within 32 bits.
* boolean: JSON true/false, or (case-insensitive, trimmed) true, false, t, f,
  yes, no, y, n, on, off, 1, 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.schemas import MONEY

# Words accepted as booleans, compared case-insensitively after trimming.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

_PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"
_MONEY_LIMIT = 10 ** 16


def is_blank(text: Column) -> Column:
    """True for NULL or white-space-only text."""
    return text.isNull() | text.rlike(r"^\s*$")


def strip(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def exact_decimal(text: Column, json_kind: Column) -> Column:
    """Unrounded ``decimal(38,18)`` value, or NULL when blank or not a number."""
    plain = text.rlike(_PLAIN_DECIMAL) | (json_kind == "NUMBER")
    return F.when(~is_blank(text) & plain, strip(text).try_cast("decimal(38,18)"))


def money(text: Column, json_kind: Column) -> Column:
    """Money value (``decimal(18,2)``) of field text; NULL when blank or invalid."""
    rounded = F.round(exact_decimal(text, json_kind), 2)
    return F.when(F.abs(rounded) < F.lit(_MONEY_LIMIT), rounded.cast(MONEY))


def money_ok(text: Column, json_kind: Column) -> Column:
    """True when the field text is blank or a valid money value."""
    return is_blank(text) | money(text, json_kind).isNotNull()


def date(text: Column) -> Column:
    """Date of field text; NULL when blank or invalid."""
    return F.when(text.rlike(_ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def date_ok(text: Column) -> Column:
    return is_blank(text) | date(text).isNotNull()


def integer(text: Column) -> Column:
    """32-bit integer of field text; NULL when blank or invalid."""
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))


def integer_ok(text: Column) -> Column:
    return is_blank(text) | integer(text).isNotNull()


def boolean(text: Column) -> Column:
    """Boolean of field text; NULL when blank or invalid."""
    word = F.lower(strip(text))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
            .when(word.isin(*FALSE_WORDS), F.lit(False)))


def boolean_ok(text: Column) -> Column:
    return is_blank(text) | boolean(text).isNotNull()
