"""Small column helpers for null handling, money and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"

BILLING_AS_OF = "2026-07-01"
LEAD_AS_OF = "2026-06-30 12:00:00"
LEAD_DAY = "2026-06-30"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero(dtype: str = MONEY_SUM) -> Column:
    return F.lit(0).cast(dtype)


def sum0(c: str | Column, dtype: str = MONEY_SUM) -> Column:
    """Sum that is 0 rather than NULL when nothing adds to it, as ``dtype`` (money sums stay
    decimal(22,2) even when they add up sums)."""
    return F.coalesce(F.sum(col_or(c)), zero(dtype)).cast(dtype)


def blank_to(c: str | Column, default: str) -> Column:
    """The JavaScript ``value || default`` on text: NULL and '' both fall back."""
    c = col_or(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or white space only."""
    c = col_or(c)
    return c.isNull() | (F.regexp_replace(c, r"^\s+$", "") == F.lit(""))


def iso_date(c: str | Column, empty: str = "") -> Column:
    return F.coalesce(F.date_format(col_or(c), "yyyy-MM-dd"), F.lit(empty))


def ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def day(value: str) -> Column:
    return F.lit(value).cast("date")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970 to a zoneless time, whatever the session's time zone."""
    seconds = (col_or(c) - ts("1970-01-01")).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(c: str | Column) -> Column:
    """The zoneless time that ``epoch_micros`` turns into ``c``."""
    seconds = (col_or(c) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return ts("1970-01-01") + F.make_dt_interval(secs=seconds)


def round_half_up_whole(c: Column) -> Column:
    """Round to a whole number with halves going up (towards +inf), as JavaScript does."""
    return F.floor(c + F.lit(0.5).cast("decimal(2,1)"))


def digits_after(c: Column, prefix: str) -> Column:
    """Digits following ``prefix`` at the start of a document number, 0 when there are none."""
    pattern = "^" + prefix.replace("-", r"\-") + r"(\d+)"
    return F.coalesce(F.regexp_extract(c, pattern, 1).try_cast("bigint"), F.lit(0).cast("bigint"))


def numbered(prefix: str, n: Column, width: int) -> Column:
    """``prefix`` plus ``n`` zero-padded to at least ``width`` digits (never truncated)."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", n))
