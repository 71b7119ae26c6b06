"""Edge cases: several passes of saved requests, open and inverted bounds, empty logs."""

import datetime as dt

from pyspark.sql import functions as F

from mailpulse.plans import plans_sql, refresh, report
from mailpulse.sources import detail
from mailpulse.sources.tables import read_table
from tests.frames import assert_same, duck


def test_requests_in_several_passes(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    monkeypatch.setattr(report, "REQUESTS_PER_PASS", 5)
    out = report.report_batch(read_table(spark, folder, "contact_rows"), read_table(spark, folder, "report_requests"))
    assert_same(out, duck(folder), plans_sql.SAVED_REQUEST_KPIS)


def test_no_requests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    requests = read_table(spark, folder, "report_requests").limit(0)
    assert report.report_batch(read_table(spark, folder, "contact_rows"), requests).count() == 0


def test_detail_bounds(spark, data_root, tmp_path):
    src = read_table(spark, f"{data_root}/sf0.001", "contact_rows")
    path = str(tmp_path / "detail")
    rows = detail.detail_rows(src)
    detail.write_detail(rows, path)
    total = rows.count()
    assert detail.scan_detail(spark, path).count() == total
    assert detail.scan_detail(spark, path, start=dt.date(2025, 1, 1)).count() == rows.where(
        F.col("Fecha_de_creacion") >= dt.date(2025, 1, 1)).count()
    assert detail.scan_detail(spark, path, end=dt.date(2024, 3, 31)).count() == rows.where(
        F.col("Fecha_de_creacion") <= dt.date(2024, 3, 31)).count()
    assert detail.scan_detail(spark, path, dt.date(2025, 2, 1), dt.date(2025, 1, 1)).count() == 0


def test_detail_refuses_to_replace_a_folder(spark, data_root, tmp_path):
    src = read_table(spark, f"{data_root}/sf0.001", "contact_rows")
    path = str(tmp_path / "detail")
    detail.write_detail(detail.detail_rows(src), path)
    try:
        detail.write_detail(detail.detail_rows(src), path)
    except Exception as err:
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()
    else:
        raise AssertionError("an existing folder was replaced")


def test_replay_without_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    runs = read_table(spark, folder, "refresh_runs")
    out = refresh.refresh_replay(read_table(spark, folder, "contact_rows"), runs.limit(0))
    assert out.count() == 0
    stopped_only = runs.withColumn("finished_at", F.lit(None).cast("timestamp_ntz"))
    assert refresh.refresh_replay(read_table(spark, folder, "contact_rows"), stopped_only).count() == 0
