"""Strict parsing of the date and time texts found in tickets, uploads and requests.

All parsers return NULL rather than raising on bad input, and accept only the exact
layout named, so that ``2023-1-5``, ``2023-02-30`` or ``21/02/2023`` never become dates
by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
FORM_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def _at(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def parse_sale_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a real date and time as TIMESTAMP_NTZ, else NULL.

    One regular-expression check of the layout, then fixed-position fields: the
    result does not depend on the session time zone.
    """
    return F.when(c.rlike(SALE_TIME_PATTERN), F.try_make_timestamp_ntz(
        _at(c, 1, 4), _at(c, 6, 2), _at(c, 9, 2), _at(c, 12, 2), _at(c, 15, 2), _at(c, 18, 2)))


def sale_time_verdict(c: Column, parsed: Column) -> Column:
    """'ok' for a usable sale time, 'missing' for null or blank text, else 'invalid'."""
    return (F.when(parsed.isNotNull(), F.lit("ok"))
            .when(c.isNull() | (F.trim(c) == ""), F.lit("missing"))
            .otherwise(F.lit("invalid")))


def parse_iso_date(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` of a real calendar date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_make_timestamp_ntz(
        _at(c, 1, 4), _at(c, 6, 2), _at(c, 9, 2), F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_form_date(c: Column) -> Column:
    """A 4-digit year, 1-2 digit month and 1-2 digit day joined by '-', else NULL."""
    parts = F.split(c, "-")
    return F.when(c.rlike(FORM_DATE_PATTERN), F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def in_date_range(d: Column, start: str, end: str) -> Column:
    """Both end days whole."""
    return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def sale_time_text_range(c: Column, start: str, end: str) -> Column:
    """A filter on the raw text that any valid sale time inside [start, end] passes.

    The layout is fixed-width, so text order is time order; Parquet can use this
    comparison to skip row groups before any parsing happens.
    """
    return (c >= F.lit(f"{start} 00:00:00")) & (c <= F.lit(f"{end} 23:59:59"))


def period_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
