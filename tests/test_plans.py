"""Physical plans: bounds reach the scan, partitions are pruned, no Python runs."""

import datetime as dt
import io
from contextlib import redirect_stdout

from mailpulse.operators import metrics, prepare, reports
from mailpulse.operators.reports import ReportFilter
from mailpulse.sources import detail
from mailpulse.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_date_bounds_are_pushed_to_parquet(spark, data_root):
    src = read_table(spark, f"{data_root}/sf0.01", "contact_rows")
    plan = _plan(prepare.filter_date_range(src, dt.date(2024, 12, 20), dt.date(2025, 1, 5)))
    assert "GreaterThanOrEqual(Fecha_de_creacion,2024-12-20T00:00)" in plan
    assert "LessThan(Fecha_de_creacion,2025-01-06T00:00)" in plan


def test_metrics_daily_reads_only_needed_columns(spark, data_root):
    src = read_table(spark, f"{data_root}/sf0.01", "contact_rows")
    plan = _plan(metrics.metrics_daily(src))
    _no_python(plan)
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "loaded_at" not in read_schema and "agency" not in read_schema
    assert "Expand" not in plan


def test_report_selection_plan(spark, data_root):
    src = read_table(spark, f"{data_root}/sf0.01", "contact_rows")
    sel = reports.selection(src, ReportFilter(agency="bdr", start=dt.date(2025, 1, 1), end=dt.date(2025, 6, 30)))
    plan = _plan(reports.range_kpis(sel))
    _no_python(plan)
    assert "PushedFilters: [IsNotNull(Fecha_de_creacion), GreaterThanOrEqual(Fecha_de_creacion" in plan


def test_detail_scan_prunes_partitions(spark, data_root, tmp_path):
    src = read_table(spark, f"{data_root}/sf0.001", "contact_rows")
    path = str(tmp_path / "detail")
    detail.write_detail(detail.detail_rows(src), path)
    # A deliberately corrupted file, made up for this test, in a month outside
    # the range: the scan only succeeds if that folder is never opened.
    (tmp_path / "detail" / "year=2024" / "month=6" / "part-corrupt.parquet").write_bytes(b"not parquet")
    df = detail.scan_detail(spark, path, dt.date(2024, 11, 15), dt.date(2025, 2, 10))
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    got = {(r.year, r.month) for r in df.select("year", "month").distinct().collect()}
    assert got == {(2024, 11), (2024, 12), (2025, 1), (2025, 2)}
    assert df.count() == detail.detail_rows(src).where(
        "Fecha_de_creacion BETWEEN DATE'2024-11-15' AND DATE'2025-02-10'"
    ).count()
