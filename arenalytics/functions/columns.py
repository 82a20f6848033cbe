"""Reusable column expressions.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.  Dates and hours are derived from epoch
microseconds, which makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Marker KDA for a player who never died, used when no ratio is supplied.
KDA_NO_DEATHS = 99.99


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    micros = F.unix_micros(col(ts))
    days = F.floor((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros = F.unix_micros(col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


# Epoch-millisecond range of timestamps Spark can hold (years 1 to 9999).
MIN_EPOCH_MS, MAX_EPOCH_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL when absent, 0 or out of range
    (so a garbage value cannot fail the job under ANSI mode)."""
    c = col(ms).try_cast("long")
    return F.when((c != 0) & c.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(c))


def whole_minutes(seconds: str | Column) -> Column:
    """Seconds / 60 truncated toward zero, as INT; NULL stays NULL."""
    return (col(seconds).cast("double") / F.lit(60.0)).cast("int")


def fractional_minutes(seconds: str | Column) -> Column:
    """Seconds / 60 as a DOUBLE; NULL stays NULL."""
    return col(seconds).cast("double") / F.lit(60.0)


def filled_kda(kda_ratio="kda_ratio", avg_kills="avg_kills", avg_assists="avg_assists",
               avg_deaths="avg_deaths") -> Column:
    """Supplied KDA, else (kills + assists) / deaths rounded half up to 2 places.

    Zero deaths give the 99.99 marker; NULL or negative deaths give NULL.
    """
    deaths = col(avg_deaths)
    computed = (
        F.when(deaths > 0, F.round((col(avg_kills) + col(avg_assists)) / deaths, 2))
        .when(deaths == 0, F.lit(KDA_NO_DEATHS))
    )
    return F.coalesce(col(kda_ratio), computed)


def filled_win_rate(win_rate="win_rate", total_wins="total_wins", total_games="total_games",
                    scale_first: bool = False) -> Column:
    """Supplied win rate (taken as given), else wins / games in percent,
    rounded half up to 2 places.

    Ingest computes ``wins / games * 100``; the analytics views compute
    ``wins * 100 / games`` (``scale_first``).  In floating point the two can
    land on different sides of a rounding tie, so each keeps its own order.
    """
    games, wins = col(total_games), col(total_wins)
    ratio = wins * 100 / games if scale_first else wins / games * 100
    computed = F.when(games > 0, F.round(ratio, 2))
    return F.coalesce(col(win_rate), computed)


def player_status(active="active") -> Column:
    a = col(active)
    return F.when(a, "active").when(~a, "inactive").otherwise("unknown")


def pooled_kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(kills + assists) / max(deaths, 1) as a DOUBLE."""
    return (kills + assists).cast("double") / F.greatest(deaths, F.lit(1)).cast("double")


def kda_without_marker(kda: Column) -> Column:
    """KDA with the no-deaths marker removed, for averaging."""
    return F.when(kda != F.lit(KDA_NO_DEATHS), kda)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places and store as DECIMAL; NULL if it does not fit."""
    exact = c.try_cast("decimal(38,10)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a DOUBLE, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact (no floating rounding)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def exact_mean(c: str | Column) -> Column:
    """Mean of non-NULL values as a DECIMAL, independent of summation order.

    Use where the mean is rounded afterwards: a floating sum can land on
    either side of a rounding tie depending on how rows were partitioned.
    """
    x = col(c).try_cast("decimal(38,10)")
    return F.sum(x) / F.count(x)


def hundredths_half_up(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator, 2) in hundredths, half up, for
    non-negative integers: an exact LONG such as 167 for 5 / 3."""
    return int_div(numerator * 200 + denominator, denominator * 2)
