"""Day bounds and stamps do not move with the session or process time zone."""

import datetime as dt

from mailpulse.operators import merge, metrics, prepare
from mailpulse.sources.tables import read_table


def test_bounds_independent_of_session_zone(spark, data_root):
    src = read_table(spark, f"{data_root}/sf0.01", "contact_rows")
    utc = prepare.filter_date_range(src, dt.date(2024, 12, 20), dt.date(2025, 1, 5)).count()
    midnight = prepare.filter_date_range(src, dt.date(2024, 12, 20), dt.date(2025, 1, 5), midnight_bounds=True).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert prepare.filter_date_range(src, dt.date(2024, 12, 20), dt.date(2025, 1, 5)).count() == utc
        assert prepare.filter_date_range(
            src, dt.date(2024, 12, 20), dt.date(2025, 1, 5), midnight_bounds=True
        ).count() == midnight
        daily = metrics.metrics_daily(src)
        stamped = merge.stamp_audit(daily.limit(0).withColumn("created_at", daily.metric_date.cast("timestamp_ntz"))
                                    .withColumn("updated_at", daily.metric_date.cast("timestamp_ntz")),
                                    daily, dt.datetime(2026, 1, 15))
        assert {r.created_at for r in stamped.select("created_at").distinct().collect()} == {dt.datetime(2026, 1, 15)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
