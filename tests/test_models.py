"""Forecast and propensity: brute-force fits and held-out accuracy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailpulse.operators import forecast, metrics, prepare, propensity
from mailpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def daily(spark, data_root):
    return metrics.metrics_daily(read_table(spark, f"{data_root}/sf0.1", "contact_rows")).cache()


def test_trend_matches_numpy_least_squares(daily):
    model = {r.measure: r for r in forecast.fit_trend_weekday(daily, window_days=56).collect()}
    rows = daily.select("metric_date", "total_rows").collect()
    last = max(r.metric_date for r in rows)
    pts = [((r.metric_date - last).days, r.total_rows) for r in rows if (r.metric_date - last).days > -56]
    t = np.array([p[0] for p in pts], dtype=float)
    y = np.array([p[1] for p in pts], dtype=float)
    b, a = np.polyfit(t, y, 1)
    m = model["total_rows"]
    assert m.origin == last
    assert math.isclose(m.b, b, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(m.a, a, rel_tol=1e-9)
    assert len(m.weekday_effect) == 7


def test_forecast_beats_a_flat_mean_on_held_out_weeks(daily):
    cutoff = daily.agg(F.max("metric_date")).first()[0] - dt.timedelta(days=28)
    train = daily.where(F.col("metric_date") <= cutoff)
    test = {r.metric_date: r.total_rows for r in daily.where(F.col("metric_date") > cutoff).collect()}
    fc = {r.metric_date: r.forecast for r in forecast.daily_volume_forecast(train, 28)
          .where(F.col("measure") == "total_rows").collect()}
    recent = [r.total_rows for r in train.where(F.col("metric_date") > cutoff - dt.timedelta(days=28)).collect()]
    flat = sum(recent) / len(recent)
    days = sorted(set(test) & set(fc))
    assert len(days) >= 20
    mae_model = sum(abs(fc[d] - test[d]) for d in days) / len(days)
    mae_flat = sum(abs(flat - test[d]) for d in days) / len(days)
    assert mae_model < mae_flat


def test_forecast_shape(daily):
    out = forecast.daily_volume_forecast(daily, horizon_days=14)
    assert out.count() == 14 * 3
    assert out.where((F.col("lower") > F.col("forecast")) | (F.col("upper") < F.col("forecast"))).count() == 0


def test_propensity_is_calibrated_on_held_out_rows(spark, data_root):
    c = prepare.classify(read_table(spark, f"{data_root}/sf0.01", "contact_rows"))
    scored = propensity.engagement_propensity(c).where("held_out").cache()
    n, rate, mean_p = scored.agg(F.count("*"), F.avg("label"), F.avg("open_probability")).first()
    assert n > 1000
    assert abs(mean_p - rate) < 0.03
    eps = 1e-9
    p = F.greatest(F.least("open_probability", F.lit(1 - eps)), F.lit(eps))
    ll = scored.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert ll < base + 0.02
