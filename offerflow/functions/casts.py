"""Typed readings of text fields that never raise, whatever the session's
ANSI setting: bad text gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def leading_date(c: Column) -> Column:
    """The calendar date written in the first ten characters (yyyy-MM-dd),
    as written: no time-zone shift, never through a timestamp. Null when those
    characters are not a valid date."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def is_iso_date_text(c: Column) -> Column:
    """True when the text starts with a valid yyyy-MM-dd date followed by
    nothing or by ``T``."""
    tail_ok = (F.length(c) == 10) | (F.substring(c, 11, 1) == "T")
    return leading_date(c).isNotNull() & tail_ok


def to_float(c: Column) -> Column:
    """32-bit float of the text, null if it is not a number."""
    return c.try_cast("float")


def to_int(c: Column) -> Column:
    """32-bit integer of the text (leading zeros lost), null if not one."""
    return c.try_cast("int")


def number_text(c: Column) -> Column:
    """Canonical text of a number held as JSON text: equal numbers give
    equal text, and the text reads back as the same double. Non-numeric text
    is kept as it is."""
    d = c.try_cast("double")
    return F.when(d.isNotNull(), d.cast("string")).otherwise(c)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session
    time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
