"""Column-level helpers: money sums, ratios, dates and display labels.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal and handed back as a double. Doubles
# summed in partition order give results that change with the partitioning;
# the decimal sum is exact, so a report is the same on every run and cluster.
MONEY_SUM_TYPE = "decimal(38,10)"

# English month names, January first, as reports print them.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Three-letter English month abbreviations accepted in release dates.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]


def col_of(c: str | Column) -> Column:
    """A Column for a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def money_total(c: str | Column) -> Column:
    """Exact decimal sum of a money column; nulls skipped, 0 when all are null.

    A value with no decimal form (NaN, infinity) counts as missing.
    """
    exact = F.sum(col_of(c).try_cast(MONEY_SUM_TYPE))
    return F.coalesce(exact, F.lit(0).cast(MONEY_SUM_TYPE))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as a double; nulls skipped, 0 when all are null."""
    return money_total(c).cast("double")


def money_mean(c: str | Column) -> Column:
    """Mean of a money column over its non-null values, computed exactly; null if none."""
    return F.avg(col_of(c).try_cast(MONEY_SUM_TYPE)).cast("double")


def steady_mean(c: str | Column) -> Column:
    """Mean of a column of doubles that comes out the same, to the last bit, for any partitioning.

    For ratios and the like, whose digits go further than money's. Values are
    added exactly as decimals, in one sum per range of sizes, so that each keeps
    its digits, up to the 22nd decimal. NaN and values from 1e27 on count as
    missing; null if none is left.
    """
    x = col_of(c).cast("double")
    size = F.abs(x)
    ranges = [(size < 1e3, 22), ((size >= 1e3) & (size < 1e13), 13), ((size >= 1e13) & (size < 1e27), 0)]
    sums = [F.coalesce(F.sum(F.when(within, x.try_cast(f"decimal(38,{digits})"))).cast("double"), F.lit(0.0)) for within, digits in ranges]
    return F.try_divide(sums[2] + sums[1] + sums[0], F.count(F.when(size < 1e27, x)))


def count_sum(c: str | Column) -> Column:
    """Sum of an integer column; nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("bigint")


def ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """numerator / denominator * scale; null when the denominator is 0 or null."""
    q = F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
    return q * F.lit(scale) if scale != 1.0 else q


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator * 100, null on a zero or null denominator."""
    return ratio(numerator, denominator, 100.0)


def round_even(c: str | Column, digits: int = 2) -> Column:
    """Round half to even (banker's rounding) at the given digit."""
    return F.bround(col_of(c), digits)


def to_datetime(c: str | Column, fmt: str | None = None) -> Column:
    """Text to a timestamp without time zone; timestamps pass through.

    Under ANSI mode text that does not parse raises an error rather than
    becoming null.
    """
    x = col_of(c)
    return F.to_timestamp_ntz(x, F.lit(fmt)) if fmt else F.to_timestamp_ntz(x)


def year_of(c: str | Column) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(col_of(c))


def month_period(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def month_name(c: str | Column) -> Column:
    """Full English month name of a date or timestamp."""
    return F.date_format(col_of(c), "MMMM")


def year_start(year: int) -> Column:
    """Midnight of 1 January of a year, as a timestamp without time zone."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(c: str | Column, year: int) -> Column:
    """True when the date falls in the year; null dates give false.

    Written as a range on the raw column so that Parquet scans can skip row
    groups by their min/max statistics.
    """
    x = col_of(c)
    return (x >= year_start(year)) & (x < year_start(year + 1))


def in_years(c: str | Column, lo: int, hi: int) -> Column:
    """True when the date falls in the years lo..hi, both ends inclusive."""
    x = col_of(c)
    return (x >= year_start(lo)) & (x < year_start(hi + 1))


def not_in_year(c: str | Column, year: int) -> Column:
    """True unless the date falls in the year: null dates are kept."""
    x = col_of(c)
    return x.isNull() | (x < year_start(year)) | (x >= year_start(year + 1))


def _plain_number(x: Column, decimals: int) -> Column:
    # format_number rounds half to even on the exact binary value, like
    # Python's format(); only its thousands separators need removing.
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def format_compact(c: str | Column, prefix: str = "$", big_decimals: int = 2,
                   small_decimals: int = 0) -> Column:
    """Compact money label: B from 1e9, M from 1e6, K from 1e3.

    The unit is chosen before rounding, so 999999.6 gives ``$1000K``;
    negative values are never scaled (``$-5000``). ``big_decimals`` applies
    to B and M, ``small_decimals`` to K and plain values. Null stays null.
    """
    x = col_of(c).cast("double")
    p = F.lit(prefix)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= 1e9, F.concat(p, _plain_number(x / 1e9, big_decimals), F.lit("B")))
        .when(x >= 1e6, F.concat(p, _plain_number(x / 1e6, big_decimals), F.lit("M")))
        .when(x >= 1e3, F.concat(p, _plain_number(x / 1e3, small_decimals), F.lit("K")))
        .otherwise(F.concat(p, _plain_number(x, small_decimals)))
    )


def format_currency(c: str | Column, decimals: int = 2) -> Column:
    """``$`` with thousands separators, e.g. ``$2,284.38`` or ``$-1,234.50``."""
    x = col_of(c).cast("double")
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, decimals)))


def format_percent(c: str | Column, decimals: int = 1) -> Column:
    """Percentage label such as ``54.3%``."""
    x = col_of(c).cast("double")
    return F.when(x.isNotNull(), F.concat(_plain_number(x, decimals), F.lit("%")))


def owners_midpoint(c: str | Column) -> Column:
    """Midpoint of an owner range written ``low - high``; null for any other text."""
    pattern = r"^(\d+) - (\d+)\z"
    x = col_of(c)
    low = F.regexp_extract(x, pattern, 1)
    high = F.regexp_extract(x, pattern, 2)
    ok = x.rlike(pattern)
    return F.when(
        ok,
        (low.try_cast("double") + high.try_cast("double")) / F.lit(2.0),
    )


def release_year(c: str | Column) -> Column:
    """Year of a release date written ``Mon d, yyyy`` or ``Mon yyyy``.

    The month must be an English three-letter abbreviation as written
    (``Jan`` ... ``Dec``); ``Coming soon``, ``TBA``, any other text or null
    give null.
    """
    months = "|".join(MONTH_ABBREVIATIONS)
    pattern = rf"^({months}) (\d{{1,2}}, )?(\d{{4}})\z"
    x = col_of(c)
    return F.when(x.rlike(pattern), F.regexp_extract(x, pattern, 3).cast("int"))


def split_list(c: str | Column, filler: str = "None") -> Column:
    """Comma-separated labels to a distinct array of trimmed items.

    Empty items and the filler (``'None'``, written where a list was
    missing) are dropped; null text gives an empty array.
    """
    x = col_of(c)
    items = F.transform(F.split(x, ","), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    kept = F.filter(items, lambda s: (s != F.lit("")) & (s != F.lit(filler)))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))
