"""A weather record without missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import canon_store, nan_to_null
from shelfcast.operators.panel import WEATHER_MEASURES


def store_cities(stores: DataFrame) -> DataFrame:
    """``storeid, city`` with names trimmed and in lower case; the smallest if a store has several."""
    return stores.groupBy(canon_store().alias("storeid")).agg(F.min(F.lower(F.trim("city"))).alias("city"))


def conditions_fill(weather: DataFrame, stores: DataFrame) -> DataFrame:
    """``storeid, date, measure, value, source`` for every store, day and measure.

    A missing value is filled from the same day's mean in the store's city, else along the
    straight line between the store's neighbouring days, else from the nearest day on the one
    side that has any.  ``source`` tells which; fills never serve to fill others.
    """
    value = {m: nan_to_null(m) for m in WEATHER_MEASURES}
    value["aqi"] = F.when(value["aqi"] >= 0, value["aqi"])
    seen = (weather.select("date", canon_store().alias("storeid"), *WEATHER_MEASURES).distinct()
            .groupBy("storeid", "date").agg(*[F.avg(v).alias(m) for m, v in value.items()]))
    first, last = (F.lit(d).cast("date") for d in weather.agg(F.min("date"), F.max("date")).first())
    spine = (seen.select("storeid").distinct().join(store_cities(stores), "storeid", "left")
             .select("storeid", "city", F.explode(F.sequence(first, last)).alias("date")))
    rows = spine.join(seen, ["storeid", "date"], "left")
    nearby = rows.where("city is not null").groupBy("city", "date").agg(
        *[F.avg(m).alias(f"{m}_city") for m in WEATHER_MEASURES])
    days = Window.partitionBy("storeid").orderBy("date")
    before, after = days.rowsBetween(Window.unboundedPreceding, -1), days.rowsBetween(1, Window.unboundedFollowing)

    def known(m: str):
        return F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("x")))

    sides = [side for m in WEATHER_MEASURES for side in
             (F.last(known(m), True).over(before).alias(f"{m}_before"), F.first(known(m), True).over(after).alias(f"{m}_after"))]

    def filled(m: str):
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        line = a.x + (b.x - a.x) * F.datediff("date", a.date) / F.datediff(b.date, a.date)
        ways = {"observed": F.col(m), "city": F.col(f"{m}_city"), "interpolated": line, "carried": F.coalesce(a.x, b.x)}
        source = F.coalesce(*[F.when(v.isNotNull(), F.lit(name)) for name, v in ways.items()])
        return F.struct(F.lit(m).alias("measure"), F.coalesce(*ways.values()).alias("value"), source.alias("source"))

    return (rows.select("*", *sides).join(nearby, ["city", "date"], "left")
            .select("storeid", "date", F.inline(F.array(*[filled(m) for m in WEATHER_MEASURES]))))
