"""Time arithmetic on exact microsecond instants, independent of session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A UTC instant from a datetime or an ISO text; naive values are UTC."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def instant_micros(value: str | dt.datetime) -> int:
    moment = parse_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = moment - epoch
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, exact to the microsecond."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in whole microseconds (bigint)."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_HOUR))


def add_micros(ts: str | Column, micros: Column | int) -> Column:
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + m)


def add_hours(ts: str | Column, hours: float | int) -> Column:
    return add_micros(ts, int(round(hours * MICROS_PER_HOUR)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def age_text(ts: str | Column, as_of: str | dt.datetime) -> Column:
    """Relative-age caption: 'just now', 'N min ago', 'N hr(s) ago', 'N day(s) ago'.

    Ages are floored whole minutes; future times read 'just now'; a null time
    gives empty text.
    """
    c = _col(ts)
    minutes = F.floor(micros_between(instant(as_of), c) / F.lit(MICROS_PER_MINUTE))
    hours = F.floor(minutes / 60)
    days = F.floor(hours / 24)
    return (
        F.when(c.isNull(), F.lit(""))
        .when(minutes < 1, F.lit("just now"))
        .when(minutes < 60, F.concat(minutes.cast("string"), F.lit(" min ago")))
        .when(hours < 24, F.concat(hours.cast("string"),
                                   F.when(hours == 1, " hr ago").otherwise(" hrs ago")))
        .otherwise(F.concat(days.cast("string"),
                            F.when(days == 1, " day ago").otherwise(" days ago")))
    )


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero for non-negative values: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio_round_half_up(num: Column, den: Column, scale: int, digits: int) -> Column:
    """round_half_up(scale * num / den, digits) computed in exact integers.

    Equals floor((2 * scale * 10^d * num + den) / (2 * den)) / 10^d for
    non-negative counts; null when den is 0.
    """
    factor = scale * 10**digits
    n = num.cast("long") * F.lit(2 * factor) + den.cast("long")
    d = den.cast("long") * F.lit(2)
    whole = F.when(den != 0, ((n - F.pmod(n, d)) / d).cast("long"))
    if digits == 0:
        return whole.cast("long")
    return whole / F.lit(float(10**digits))


def allowance_micros(hours: Column, weight: Column) -> Column:
    """``hours`` x ``weight`` hours in microseconds, exact (the weight has two decimals).

    5 hours at weight 0.75 is 3 h 45 min: the product is taken in decimals,
    never truncated to whole hours.
    """
    return (hours.cast("decimal(20,2)") * weight * F.lit(MICROS_PER_HOUR)).cast("long")


def mean_age_caption(hours: str | Column) -> Column:
    """Caption of a mean age in hours: '—' when not positive, 'x.x h' under 48 hours, else 'x.x d'.

    One decimal, rounded half up.
    """
    h = _col(hours)
    return (
        F.when(h.isNull() | (h <= 0), F.lit("—"))
        .when(h < 48, F.format_string("%.1f h", round_half_up(h, 1)))
        .otherwise(F.format_string("%.1f d", round_half_up(h / 24, 1)))
    )
