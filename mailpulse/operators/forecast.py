"""Forecasting daily contact volumes from the daily metrics.

Each measure is modelled over a trailing window as a linear trend plus a
day-of-week effect, fitted in closed form from grouped sums (ordinary
least squares for the trend, then the mean residual per weekday). All
fitting is aggregation over the daily table, which has one row per day, so
it is cheap whatever the size of the contact table behind it. Days
without rows are missing observations, not zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["total_rows", "valid_emails", "unique_valid_emails"]


def _series(daily: DataFrame, measures: list[str]) -> DataFrame:
    wide = daily.select("metric_date", *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot("metric_date", measures, "measure", "y").where(F.col("y").isNotNull())


def fit_trend_weekday(daily: DataFrame, window_days: int = 56, measures: list[str] | None = None) -> DataFrame:
    """Per measure: intercept, slope (per day), weekday effects and residual spread.

    The window is the ``window_days`` days ending at the last day present.
    Output columns: measure, origin (the last day), a, b, sigma, and
    ``weekday_effect``, a map from day of week (1 = Sunday) to its effect.
    """
    measures = measures or MEASURES
    series = _series(daily, measures)
    last = series.groupBy("measure").agg(F.max("metric_date").alias("origin"))
    s = (
        series.join(last, "measure")
        .withColumn("t", F.datediff("metric_date", "origin").cast("double"))
        .where(F.col("t") > -window_days)
    )
    sums = s.groupBy("measure", "origin").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(0.0)
    coef = sums.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    resid = s.join(coef.select("measure", "a", "b"), "measure").withColumn(
        "r", F.col("y") - (F.col("a") + F.col("b") * F.col("t"))
    )
    weekday = resid.groupBy("measure", F.dayofweek("metric_date").alias("dow")).agg(
        F.avg("r").alias("effect")
    )
    effects = weekday.groupBy("measure").agg(
        F.map_from_entries(F.collect_list(F.struct("dow", "effect"))).alias("weekday_effect")
    )
    spread = (
        resid.join(weekday, ["measure"]).where(F.dayofweek("metric_date") == F.col("dow"))
        .groupBy("measure")
        .agg(F.coalesce(F.stddev_samp(F.col("r") - F.col("effect")), F.lit(0.0)).alias("sigma"))
    )
    return coef.select("measure", "origin", "a", "b").join(effects, "measure").join(spread, "measure")


def daily_volume_forecast(
    daily: DataFrame, horizon_days: int = 28, window_days: int = 56, measures: list[str] | None = None
) -> DataFrame:
    """Forecast the next ``horizon_days`` days of each measure.

    Output: metric_date, measure, forecast, lower, upper (a 95 % band from
    the residual spread), horizon (days after the last observed day).
    Forecasts are clipped at zero.
    """
    model = fit_trend_weekday(daily, window_days, measures)
    days = model.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon")
    ).withColumn("metric_date", F.date_add("origin", F.col("horizon")))
    effect = F.coalesce(F.col("weekday_effect")[F.dayofweek("metric_date")], F.lit(0.0))
    point = F.col("a") + F.col("b") * F.col("horizon") + effect
    band = F.lit(1.96) * F.col("sigma")
    return days.select(
        "metric_date",
        "measure",
        F.greatest(point, F.lit(0.0)).alias("forecast"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"),
        F.greatest(point + band, F.lit(0.0)).alias("upper"),
        "horizon",
    )
