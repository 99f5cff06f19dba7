"""Number parsing from dirty text, and truncation.

Every parser returns NULL for text it cannot read instead of failing, so the jobs run under
ANSI mode without special settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import as_col
from tessera.functions.text import trim_ws

DIGIT_RUN = "[0-9]+"
RATE_PATTERN = r"[0-9]+\.[0-9]+"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def digit_runs(c) -> Column:
    """Integer values of all maximal runs of ASCII digits, in order.

    NULL for NULL text, an empty array for text without digits. ``1.5万-2万`` gives ``[1, 5, 2]``.
    """
    return F.transform(F.regexp_extract_all(as_col(c), F.lit(DIGIT_RUN), 0),
                       lambda x: x.try_cast("bigint"))


def range_midpoint(c, unit: int = 1000) -> Column:
    """Mean of the digit runs times ``unit``: ``23k-89k`` gives 56000.0.

    Units, decimal points and suffixes are not interpreted. NULL when the text is NULL or has no
    digit, so a missing salary never turns into NaN.
    """
    runs = F.transform(F.regexp_extract_all(as_col(c), F.lit(DIGIT_RUN), 0),
                       lambda x: x.cast("double"))
    n = F.size(runs)
    total = F.aggregate(runs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(n > 0, total / n * unit)


def parse_rate(c, as_decimal: bool = False) -> Column:
    """First ``digits.digits`` in the text as a number, not divided by 100.

    ``7.90%`` gives 7.9; ``0%``, ``.5%``, ``--`` and NULL give NULL. With ``as_decimal`` the value
    is an exact ``decimal(38,18)``, so sums do not pick up float noise.
    """
    m = F.regexp_extract(as_col(c), RATE_PATTERN, 0)
    return F.when(m != "", m.try_cast("decimal(38,18)" if as_decimal else "double"))


def whole_number(c, type_: str = "bigint") -> Column:
    """Text as a whole number: optional sign and digits after trimming white space, within range.

    ``' 88'`` gives 88; ``'约120'``, ``'12.0'``, ``'1,024'`` and ``'NULL'`` give NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast(type_))


def decimal_number(c, type_: str = "double") -> Column:
    """Text as a decimal number after trimming white space (``4.5``, ``5``, ``.5``), else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_))


def percent_number(c, type_: str = "double") -> Column:
    """A rate written as a percentage: all white space and one trailing '%' removed, then a
    decimal number. ``'0%'`` gives 0, ``'.5%'`` 0.5, ``'7.9 %'`` 7.9; other text gives NULL."""
    t = F.regexp_replace(F.regexp_replace(as_col(c), r"(?U)\s", ""), "%$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_))


def truncate_decimals(c, digits: int, exact: bool = False) -> Column:
    """Cuts a number toward zero to ``digits`` decimals and returns a double.

    Doubles first go through ``decimal(38,9)`` so that float noise such as 0.7999999999999999 is
    absorbed before cutting: 0.1 + 0.7 gives 0.8, 29966.666… gives 29966.66. With ``exact`` the
    input is already an exact decimal and is cut as it is.
    """
    d = as_col(c) if exact else as_col(c).try_cast("decimal(38,9)")
    cut = F.when(d >= 0, F.floor(d, F.lit(digits))).otherwise(F.ceil(d, F.lit(digits)))
    return cut.cast("double")


def extract_numbers(c) -> Column:
    """Every run of ASCII digits as an integer, in order (the same as :func:`digit_runs`)."""
    return digit_runs(c)


def to_number(c, type_: str = "double") -> Column:
    """Text to a number of ``type_`` (``int``, ``bigint``, ``double``, ``decimal(p,s)``); text
    that is not such a number gives NULL instead of failing."""
    return as_col(c).try_cast(type_)
