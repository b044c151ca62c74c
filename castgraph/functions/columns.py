"""Typed readings of raw JSON text.

Bodies are parsed with every scalar leaf declared as a string, so a quoted
number or a stray word never turns a whole document into a corrupt record.
The helpers here turn that raw text into typed values, giving null where the
text is not of the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def json_integer(text: Column) -> Column:
    """A JSON integer or a string of decimal digits as a long, else null.

    ``1.0``, ``"many"`` and values that overflow a long give null.
    """
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def json_number(text: Column) -> Column:
    """A JSON number as a double, else null."""
    return text.try_cast("double")


def valid_iso_date_text(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd`` and names a real calendar day."""
    return text.rlike(_ISO_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def iso_date(text: Column) -> Column:
    """``text`` as a date when it is a valid ``yyyy-MM-dd`` date, else null.

    Year-only values, padding, slashes and impossible days such as
    ``2021-02-30`` all give null.
    """
    return F.when(valid_iso_date_text(text), F.try_to_date(text, "yyyy-MM-dd"))


def json_entries(text: Column, entries: T.ArrayType) -> Column:
    """The objects of a JSON list; an entry that is not an object has null fields and spoils no other.

    Null when ``text`` is not a list.
    """
    return F.transform(F.from_json(text, "array<string>"), lambda entry: F.from_json(entry, entries.elementType))
