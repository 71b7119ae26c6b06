"""Results stay exact when one address holds a third of all rows."""

import pytest
from pyspark.sql import functions as F

from mailpulse import catalog
from mailpulse.operators import metrics_sql, prepare, prepare_sql, reports_sql
from mailpulse.plans import plans_sql
from mailpulse.sources.tables import read_table
from tests.frames import assert_same, duck

# A made-up agency mailbox typed in place of guests' addresses.
HOT = "reservas@hot-mailbox.example"


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    src = read_table(spark, f"{data_root}/sf0.01", "contact_rows")
    hot = (F.abs(F.xxhash64("loaded_at", "Localizador")) % 3) == 0
    out = src.withColumn("Email", F.when(hot, F.lit(HOT)).otherwise(F.col("Email"))).withColumn(
        "agency", F.when(~hot & (F.abs(F.xxhash64("Localizador")) % 2 == 0), F.lit("WEB")).otherwise(F.col("agency"))
    )
    out.write.parquet(f"{folder}/contact_rows.parquet")
    for name in ("stored_daily", "stored_domains", "stored_history", "report_requests", "refresh_runs", "contact_changes"):
        read_table(spark, f"{data_root}/sf0.01", name).write.parquet(f"{folder}/{name}.parquet")
    read_table(spark, f"{data_root}/sf0.01", "contact_import").write.parquet(f"{folder}/contact_import.parquet")
    return folder


CASES = {
    "metrics_daily": metrics_sql.METRICS_DAILY,
    "email_history": metrics_sql.EMAIL_HISTORY,
    "kpis_by_agency": metrics_sql.KPIS_BY_AGENCY,
    "flag_duplicates": prepare_sql.FLAG_DUPLICATES,
    "top_duplicate_emails": reports_sql.TOP_DUPLICATE_EMAILS,
    "range_report": plans_sql.RANGE_REPORT_BDR_H1_2025,
    "report_batch": plans_sql.SAVED_REQUEST_KPIS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed, name):
    assert_same(getattr(catalog, name)(spark, skewed), duck(skewed), CASES[name])


def test_hot_address_is_a_third(spark, skewed):
    src = read_table(spark, skewed, "contact_rows")
    share = src.where(F.col("Email") == HOT).count() / src.count()
    assert 0.3 < share < 0.37


def test_the_hot_address_is_split_over_tasks(spark, skewed):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # A random text keeps the hot rows from compressing away.
        # Adaptive execution splits a key between the outputs of earlier tasks, so there must be several.
        rows = read_table(spark, skewed, "contact_rows").repartition(8).withColumn("note", F.randstr(F.lit(60), F.lit(1)))
        flagged = prepare.flag_duplicates(rows)
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
