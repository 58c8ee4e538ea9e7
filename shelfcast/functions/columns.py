"""Native column expressions (no Python UDFs): cleaning, targets, calendar and
weather derivations.  All stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FORECAST = 1e7

# Air quality levels by the upper bound of each band (index value, inclusive).
AQI_BANDS = (("I", 50.0), ("II", 100.0), ("III", 200.0), ("IV", 300.0))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon_store(c: str | Column = "storeid") -> Column:
    """Store ids arrive lower-cased or padded; compare them trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    """NaN compares greater than every number in Spark, so read it as null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def log_target(c: str | Column) -> Column:
    """``ln(1 + x)`` for positive ``x``, else 0 (null, zero and returns)."""
    x = col(c)
    return F.when(x > 0, F.log1p(x)).otherwise(F.lit(0.0))


def restore_target(c: str | Column) -> Column:
    """Inverse of :func:`log_target`, clipped to ``[0, 1e7]``."""
    return F.least(F.greatest(F.expm1(col(c)), F.lit(0.0)), F.lit(MAX_FORECAST))


def iso_weekday(c: str | Column = "date") -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(col(c)) + 1).cast("int")


def sunday_zero_weekday(c: str | Column = "date") -> Column:
    """0 = Sunday, 1 = Monday .. 6 = Saturday."""
    return (F.dayofweek(col(c)) - 1).cast("int")


def segment_of(c: str | Column = "date") -> Column:
    """'weekend' for Saturday and Sunday, else 'workday'."""
    return F.when(F.weekday(col(c)) >= 5, F.lit("weekend")).otherwise(F.lit("workday"))


def day_type_of_weekday(weekday: str | Column) -> Column:
    """'work_day' for ISO weekday 1-5, else 'weekends'."""
    w = col(weekday)
    return F.when(w.between(1, 5), F.lit("work_day")).otherwise(F.lit("weekends"))


def aqi_level(c: str | Column = "aqi") -> Column:
    """Band of the air quality index; null for negative (sensor error) or null."""
    x = col(c)
    expr = F.when(x < 0, F.lit(None).cast("string"))
    for name, upper in AQI_BANDS:
        expr = expr.when(x <= upper, F.lit(name))
    return expr.when(x > AQI_BANDS[-1][1], F.lit("V"))


def comfort_index(tem: str | Column = "tem", rhu: str | Column = "rhu",
                  wind: str | Column = "windspeed") -> Column:
    """Discomfort index from temperature (C), humidity (%) and wind (m/s).

    ``(1.818 t + 18.18)(0.88 + 0.002 h) + (t - 32)/(45 - t) - (3.2 w + 18.2)``;
    null where ``t = 45``.
    """
    t, h, w = col(tem), col(rhu), col(wind)
    return ((F.lit(1.818) * t + F.lit(18.18)) * (F.lit(0.88) + F.lit(0.002) * h)
            + F.try_divide(t - F.lit(32.0), F.lit(45.0) - t)
            - (F.lit(3.2) * w + F.lit(18.2)))


def flag(cond: Column) -> Column:
    """Boolean condition as 0/1 integer, null treated as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clean_spname(c: str | Column = "spname") -> Column:
    """Trim names and fold inner runs of white space (full-width too) into one."""
    folded = F.regexp_replace(col(c), r"[\s　]+", " ")
    return F.regexp_replace(folded, r"^ | $", "")
