"""Column mapping: renamed and retyped creation columns, absent counters, empty input."""

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import metrics, prepare
from mailpulse.plans import report
from mailpulse.operators.reports import ReportFilter
from mailpulse.sources.schema import ContactColumns, MissingColumnsError, project_contacts
from mailpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "contact_rows")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_creation_column_with_spaces(src):
    renamed = src.withColumnRenamed("Fecha_de_creacion", "Referido en fecha")
    cols = ContactColumns(created="Referido en fecha")
    assert _rows(metrics.metrics_daily(renamed, cols)) == _rows(metrics.metrics_daily(src))
    got = prepare.filter_date_range(renamed, "2025-01-01", "2025-01-31", cols).count()
    assert got == prepare.filter_date_range(src, "2025-01-01", "2025-01-31").count()


def test_date_and_text_typed_creation_columns(src):
    as_date = src.withColumn("Fecha_de_creacion", F.to_date("Fecha_de_creacion"))
    as_text = src.withColumn("Fecha_de_creacion", F.date_format("Fecha_de_creacion", "yyyy-MM-dd HH:mm:ss"))
    want = _rows(metrics.metrics_daily(src))
    assert _rows(metrics.metrics_daily(as_date)) == want
    assert _rows(metrics.metrics_daily(as_text)) == want
    for typed in (as_date, as_text):
        assert prepare.filter_date_range(typed, "2025-01-01", "2025-01-31").count() == \
            prepare.filter_date_range(src, "2025-01-01", "2025-01-31").count()


def test_absent_counters_read_as_zero(src):
    cols = ContactColumns(opens=None, clicks=None)
    daily = metrics.metrics_daily(src.drop("opens", "clicks"), cols)
    assert daily.agg(F.sum("total_opens"), F.sum("total_clicks")).first() == (0.0, 0.0)
    projected = project_contacts(src.drop("clicks"), ContactColumns(clicks="clicks"))
    assert projected.where(F.col("clicks") != 0.0).count() == 0


def test_empty_table(spark, src):
    empty = src.limit(0)
    assert metrics.metrics_daily(empty).count() == 0
    assert metrics.metrics_daily(empty).columns[0] == "metric_date"
    rows = {(r.section, r.item): r.value for r in report.range_report(empty, ReportFilter()).collect()}
    assert rows[("kpi", "total")] == 0 and rows[("funnel", "total")] == 0.0


def test_missing_columns_are_named(src):
    with pytest.raises(MissingColumnsError) as err:
        metrics.metrics_daily(src.drop("Email"))
    assert "Fecha_de_creacion" in str(err.value) and "Email" in str(err.value)
