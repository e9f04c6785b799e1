"""Date arithmetic and date formatting as Spark column expressions.

Three kinds of "month" are used by the reports and must not be mixed:

* cycle months: whole days (floored, so minus one hour is -1 day) / 30.42;
* fractional months: fractional days / 30.42, for variances and elapsed time;
* mean months: whole days / 30.436875 (the mean Gregorian month), 3 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.common import col

# Days per month used by cycle-time and variance reports.
REPORT_MONTH_DAYS = 30.42
# Mean Gregorian month in days (365.2425 / 12).
MEAN_MONTH_DAYS = 30.436875
MICROS_PER_DAY = 86_400_000_000


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def fractional_days(end, start) -> Column:
    """``end - start`` in days, with the time of day as a fraction."""
    return (_micros(col(end)) - _micros(col(start))) / F.lit(float(MICROS_PER_DAY))


def whole_days(end, start) -> Column:
    """``end - start`` in whole days, floored toward negative infinity."""
    return F.floor(fractional_days(end, start))


def cycle_months(end, start) -> Column:
    """Floored elapsed days / 30.42; null if either date is null."""
    return whole_days(end, start) / F.lit(REPORT_MONTH_DAYS)


def fractional_months(end, start) -> Column:
    """Fractional elapsed days / 30.42; null if either date is null."""
    return fractional_days(end, start) / F.lit(REPORT_MONTH_DAYS)


def date_variance(start, end, unit: str = "days") -> Column:
    """``end - start`` in floored days, or in mean months rounded to 3 places."""
    days = whole_days(end, start)
    if unit == "days":
        return days
    if unit == "months":
        return F.bround(days / F.lit(MEAN_MONTH_DAYS), 3)
    raise ValueError(f"unit must be 'days' or 'months', not {unit!r}")


def date_encodings(ts, prefix: str = "date") -> list[Column]:
    """UTC date, ``dd-MMM-yyyy`` text, epoch seconds and spreadsheet serial."""
    d = F.to_date(col(ts))
    return [
        d.alias(prefix),
        F.date_format(d, "dd-MMM-yyyy").alias(f"{prefix}_string"),
        (F.unix_date(d).cast("long") * F.lit(86400)).alias(f"{prefix}_num"),
        F.datediff(d, F.lit("1899-12-30").cast("date")).cast("long").alias(f"{prefix}_excel"),
    ]


def format_date(ts, pattern: str = "yyyy/MM/dd") -> Column:
    """Render a date or timestamp with a Spark datetime pattern; null stays null."""
    return F.date_format(col(ts), pattern)


def format_dates(df, pattern: str = "yyyy/MM/dd", columns: list[str] | None = None):
    """Render the named (or all date and timestamp) columns of ``df`` as text."""
    chosen = columns if columns is not None else [
        f.name for f in df.schema.fields
        if f.dataType.typeName() in ("date", "timestamp", "timestamp_ntz")]
    return df.withColumns({c: F.date_format(F.col(c), pattern) for c in chosen})


DEFAULT_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "yyyy-MM-dd'T'HH:mm:ssX",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy",
)


def parse_timestamp(text, formats=DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """First format that parses wins; unparsable text becomes null."""
    c = F.trim(col(text))
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def parse_date(text) -> Column:
    """A real date written as yyyy-MM-dd or MM/dd/yyyy; other text becomes null."""
    c = F.trim(col(text))
    return F.when(c.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})$"),
                  parse_timestamp(c, ("yyyy-MM-dd", "MM/dd/yyyy")).cast("date"))


def normalize_timestamp(ts, mode: str) -> Column:
    """Floor to the day, floor and add 10 hours, keep the date, or keep the year."""
    c = col(ts)
    if mode == "day":
        return F.date_trunc("day", c)
    if mode == "day_plus_10h":
        return F.date_trunc("day", c) + F.expr("INTERVAL 10 HOURS")
    if mode == "naive":
        return c.cast("timestamp_ntz")
    if mode == "date":
        return F.to_date(c)
    if mode == "year":
        return F.year(c)
    raise ValueError(f"unknown mode {mode!r}")
