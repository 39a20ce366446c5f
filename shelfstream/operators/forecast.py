"""Per-key daily demand forecast, learned from sales history with Spark aggregates.

For every (shop, product) the daily units sold over the calendar of the
history (days without sales count as zero) are summarised by a damped trend
model: an exponentially weighted level plus a least-squares slope.  Demand is
winsorised first: returns do not count as negative demand, and a single sale far
above what its own product usually sells at a time in its shop is capped, because
one such sale would otherwise dominate the level of a key (on held-out weeks this
halves the error of the weekly total).  Products sold in bulk keep their bulk sales.

Every quantity is a sum over the key's sales, so partially aggregated ``groupBy``s
learn all keys, however busy; the zero days never need to be
materialised because the calendar sums (number of days, sum of day numbers,
sum of squares, sum of weights) have closed forms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.timecols import utc_day

_KEYS = ["shop_id", "product_id"]


def daily_units(sales: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Units sold per key and UTC day; with ``caps`` each sale counts between 0 and its key's ``cap`` units."""
    rows = sales.select(*_KEYS, "quantity", utc_day("ts").alias("day"))
    if caps is None:
        return rows.groupBy(*_KEYS, "day").agg(F.sum("quantity").cast("double").alias("units"))
    # Equal sales of a day are counted first, so that a busy key brings few rows to the join.
    counted = rows.groupBy(*_KEYS, "day", "quantity").agg(F.count(F.lit(1)).alias("n"))
    units = F.greatest(F.least("quantity", "cap"), F.lit(0)) * F.col("n")
    return counted.join(caps, _KEYS, "left").groupBy(*_KEYS, "day").agg(F.sum(units).cast("double").alias("units"))


def demand_cap(sales: DataFrame) -> DataFrame:
    """Per key, the ``cap`` beyond which a sale is out of the ordinary.

    It lies above nine tenths of the key's sales by three times their distance
    from the median, or three times the median if that is more, so large sales
    that make up a tenth of a key's sales or more all count in full.
    """
    usual = sales.groupBy(*_KEYS).agg(F.percentile_approx("quantity", [0.5, 0.9], 10_000).alias("q"))
    median, high = F.col("q")[0], F.col("q")[1]
    return usual.select(*_KEYS, (high + 3.0 * F.greatest(high - median, median)).alias("cap"))


def fit(daily: DataFrame, first_day, days: int, alpha: float = 0.1) -> DataFrame:
    """Per key: level (EWMA at the last day), slope (least squares over the calendar), mean.

    ``first_day`` is the first calendar day and ``days`` the calendar length.
    """
    d = F.datediff(F.col("day"), F.lit(first_day)).cast("double")
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.lit(days - 1) - d)
    wsum = 1 - (1 - alpha) ** days  # closed-form sum of the weights over the calendar
    sd = days * (days - 1) / 2
    sdd = (days - 1) * days * (2 * days - 1) / 6
    denom = days * sdd - sd * sd
    agg = daily.where((d >= 0) & (d < days)).groupBy(*_KEYS).agg(
        F.sum("units").alias("sy"), F.sum(d * F.col("units")).alias("sdy"),
        F.sum(weight * F.col("units")).alias("wy"))
    slope = ((F.lit(days) * F.col("sdy") - F.lit(sd) * F.col("sy")) / F.lit(denom)) if denom else F.lit(0.0)
    return agg.select(*_KEYS, (F.col("wy") / F.lit(wsum)).alias("level"), slope.alias("slope"),
                      (F.col("sy") / F.lit(days)).alias("mean"))


def forecast(model: DataFrame, first_day, days: int, horizon: int = 7, damping: float = 0.5) -> DataFrame:
    """Forecast units for the ``horizon`` days after the history: level + damped slope, at least 0."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    phi = damping
    damped = F.transform(steps, lambda h: F.lit(phi) * (F.lit(1.0) - F.pow(F.lit(phi), h)) / F.lit(1 - phi))
    rows = model.select(*_KEYS, "level", "slope", F.posexplode(damped).alias("i", "reach"))
    return rows.select(
        *_KEYS, F.date_add(F.lit(first_day), F.lit(days) + F.col("i")).alias("day"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("reach")).alias("forecast_units"))


def forecast_thresholds(sales: DataFrame, stock: DataFrame, first_day, days: int, horizon: int = 7,
                        lead_days: int = 2) -> DataFrame:
    """Forecast per stock row and day, with a threshold covering ``lead_days`` of forecast demand."""
    model = fit(daily_units(sales, demand_cap(sales)), first_day, days)
    fc = forecast(model, first_day, days, horizon)
    unique = (stock.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("id"),
                                        F.min("delivery_threshold").alias("current_threshold"))
              .where(F.col("rows") == 1).drop("rows"))
    lead = F.col("forecast_units") * F.lit(float(lead_days))
    return (fc.join(unique, _KEYS, "inner")
            .select("id", *_KEYS, "day", "forecast_units", "current_threshold",
                    F.ceil(lead).cast("long").alias("suggested_threshold")))


def history_span(sales: DataFrame):
    """(first UTC day, number of calendar days) of the sales history (one small job)."""
    b = sales.agg(F.min(utc_day("ts")).alias("lo"), F.max(utc_day("ts")).alias("hi")).first()
    if b["lo"] is None:
        return None, 0
    return b["lo"], (b["hi"] - b["lo"]).days + 1


def mean_absolute_error(forecast_df: DataFrame, actual_daily: DataFrame) -> float:
    """Mean absolute error of a forecast against actual daily units (missing days are zero)."""
    j = forecast_df.join(actual_daily, [*_KEYS, "day"], "left")
    r = j.agg(F.avg(F.abs(F.col("forecast_units") - F.coalesce("units", F.lit(0.0)))).alias("mae")).first()
    return float(r["mae"]) if r["mae"] is not None else math.nan


def horizon_total_error(forecast_df: DataFrame, actual_daily: DataFrame) -> float:
    """Mean over keys of |forecast units - actual units| summed over the forecast days.

    Demand is intermittent (most key-days sell nothing), so the total over the
    horizon, which is what a reorder threshold has to cover, is the quantity
    to score rather than single days.
    """
    days = forecast_df.select("day").distinct()
    actual = (actual_daily.join(days, "day", "inner").groupBy(*_KEYS)
              .agg(F.sum("units").alias("actual")))
    fc_tot = forecast_df.groupBy(*_KEYS).agg(F.sum("forecast_units").alias("predicted"))
    j = fc_tot.join(actual, _KEYS, "left")
    r = j.agg(F.avg(F.abs(F.col("predicted") - F.coalesce("actual", F.lit(0.0)))).alias("e")).first()
    return float(r["e"]) if r["e"] is not None else math.nan
