"""Text column expressions: trimming, comma fields, CSV field counts and city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import as_col

# White space at either end, Unicode white space included (ideographic space, NBSP).
_WS_EDGES = r"(?U)^\s+|\s+$"


def trim_ws(c) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks); NULL stays NULL."""
    return F.regexp_replace(as_col(c), _WS_EDGES, "")


def strip_cr(c) -> Column:
    """Removes one trailing carriage return, as left by files written with CRLF line ends."""
    return F.regexp_replace(as_col(c), r"\r\z", "")


def utc_date(timestamp) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone is."""
    days = F.floor(F.unix_micros(as_col(timestamp)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def split_fields(c) -> Column:
    """Splits a line at every comma, ignoring quotes, and drops all trailing empty fields.

    This is how a plain ``String.split(",")`` counts fields: ``a,b,,,`` has two fields and a line
    of only commas, or an empty line, has none.
    """
    trimmed = F.regexp_replace(as_col(c), ",+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ","))


def join_fields(fields) -> Column:
    """Joins fields back into one comma-separated line."""
    return F.array_join(as_col(fields), ",")


def count_tokens(fields, tokens=("",)) -> Column:
    """Number of array elements equal to one of the marker tokens (exact, case-sensitive)."""
    toks = list(tokens)
    return F.size(F.filter(as_col(fields), lambda x: x.isin(toks)))


def csv_field_count(c) -> Column:
    """Commas outside double quotes plus one: the number of fields a CSV parser sees in a line.

    Quoted sections are removed first (a doubled quote ends one and begins the next, which counts
    the same); an unterminated quote runs to the end of the line.
    """
    unquoted = F.regexp_replace(as_col(c), r'"[^"]*("|$)', "")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + 1


def city_of(location, keep_empty_city: bool = False) -> Column:
    """City part of a ``city-district`` location: trimmed, cut before the first '-'.

    NULL when the location is NULL or empty after trimming, and, unless ``keep_empty_city``,
    when nothing precedes the first '-'.
    """
    t = trim_ws(location)
    city = F.substring_index(t, "-", 1)
    if keep_empty_city:
        return F.when(t != "", city)
    return F.when(city != "", city)


def replace_when(c, condition: Column, value) -> Column:
    """``value`` where ``condition`` holds, else the column unchanged (NULL can be assigned)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.when(condition, v).otherwise(as_col(c))
