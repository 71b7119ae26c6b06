"""Streams reach the batch result, with late rows, across a stop and restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mailpulse.operators import metrics
from mailpulse.sources.tables import read_table
from mailpulse.streaming import jobs

SLICES = 4


def _land(src, root, first, last):
    """Write load-order slices first..last of ``src`` as landing folders."""
    # The test tables are small, so one ordered window over them is fine here.
    ordered = src.withColumn("_slice", F.ntile(SLICES).over(Window.orderBy("loaded_at")))
    for i in range(first, last + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            f"{root}/slice-{i:02d}"
        )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "contact_rows")


@pytest.mark.parametrize(
    "start,read,batch",
    [
        (jobs.start_metrics_daily, jobs.read_metrics_daily, metrics.metrics_daily),
        (jobs.start_domains_daily, jobs.read_domains_daily, metrics.domains_daily),
        (jobs.start_email_history, jobs.read_email_history, metrics.email_history),
        (jobs.start_occurrences_by_dimension, jobs.read_occurrences_by_dimension,
         metrics.occurrences_by_dimension),
    ],
)
def test_stream_resumes_without_loss_or_double_count(spark, src, tmp_path, start, read, batch):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(src, landing, 1, 2)
    jobs.run_to_end(start(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    # Restarting with nothing new changes nothing.
    before = _sorted(read(spark, out))
    jobs.run_to_end(start(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert _sorted(read(spark, out)) == before
    _land(src, landing, 3, SLICES)
    jobs.run_to_end(start(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert _sorted(read(spark, out)) == _sorted(batch(src))


def test_detail_stream_writes_each_row_once(spark, src, tmp_path):
    from mailpulse.sources.detail import detail_rows

    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(src, landing, 1, 2)
    jobs.run_to_end(jobs.start_detail_export(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    jobs.run_to_end(jobs.start_detail_export(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    _land(src, landing, 3, SLICES)
    jobs.run_to_end(jobs.start_detail_export(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert _sorted(jobs.read_detail_export(spark, out)) == _sorted(detail_rows(src))


def test_compaction_keeps_the_latest_values(spark, src, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(src, landing, 1, 2)
    jobs.run_to_end(jobs.start_email_history(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    before = _sorted(jobs.read_email_history(spark, out))
    through = jobs.compact(spark, jobs.history_table(out))
    assert through is not None
    assert _sorted(jobs.read_email_history(spark, out)) == before
    assert jobs.compact(spark, jobs.history_table(out)) == through
    _land(src, landing, 3, SLICES)
    jobs.run_to_end(jobs.start_email_history(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert _sorted(jobs.read_email_history(spark, out)) == _sorted(metrics.email_history(src))


def test_daily_stream_with_compacted_state(spark, src, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(src, landing, 1, 2)
    jobs.run_to_end(jobs.start_metrics_daily(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert jobs.compact(spark, jobs.day_key_table(out)) is not None
    _land(src, landing, 3, SLICES)
    jobs.run_to_end(jobs.start_metrics_daily(jobs.contact_stream(spark, f"{landing}/*", src.schema), out, ckpt))
    assert _sorted(jobs.read_metrics_daily(spark, out)) == _sorted(metrics.metrics_daily(src))


def test_sinks_compact_themselves(spark, src, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    landing = str(tmp_path / "landing")
    _land(src, landing, 1, SLICES)
    for start, read, table, batch in [
        (jobs.start_metrics_daily, jobs.read_metrics_daily, jobs.day_key_table, metrics.metrics_daily),
        (jobs.start_email_history, jobs.read_email_history, jobs.history_table, metrics.email_history),
    ]:
        out, ckpt = str(tmp_path / f"out-{start.__name__}"), str(tmp_path / f"ckpt-{start.__name__}")
        jobs.run_to_end(start(jobs.contact_stream(spark, f"{landing}/*", src.schema, 1), out, ckpt))
        assert jobs._committed_snapshot(spark, table(out)) is not None
        assert _sorted(read(spark, out)) == _sorted(batch(src))
