"""Change feed, export loading, spellings and the report cube on small rows. All contacts are made up."""

import datetime as dt
import random
import re
from itertools import product

import pytest

from mailpulse import catalog
from mailpulse.operators import propensity, reports, spellings
from mailpulse.operators.prepare import classify
from mailpulse.sources import export_load
from mailpulse.sources.schema import MissingColumnsError
from mailpulse.sources.store import TableStore
from mailpulse.streaming import jobs

FEED = "change_id long, row_id long, op string, Email string, Fecha_de_creacion timestamp_ntz, opens string, clicks string"
JAN = [dt.datetime(2025, 1, d, 10) for d in range(1, 6)]


def test_changes_in_any_order_and_again(spark, tmp_path):
    changes = [
        (1, 10, "insert", "a@example.com", JAN[0], "1", None),
        (2, 11, "insert", "a@example.com", JAN[0], "2", None),
        (3, 12, "insert", "b@example.org", JAN[1], None, None),
        (4, 10, "update", "a@example.com", JAN[2], "4", None),  # moved to another day
        (5, 12, "delete", "b@example.org", JAN[1], None, None),  # its day loses the last contact
        (6, 13, "delete", None, None, None, None),  # deleted before its older change arrives
        (0, 13, "insert", "c@example.com", JAN[3], "9", None),
        (7, 14, "DELETE", "d@example.com", JAN[2], None, None),  # not the op that deletes
        (8, 15, "insert", "e@example.com", None, None, None),
    ]
    for seed in range(2):
        feed = changes + changes[:4]
        random.Random(seed).shuffle(feed)
        landing, out, progress = (f"{tmp_path}/{name}-{seed}" for name in ("landing", "out", "progress"))
        for part in range(3):
            rows = spark.createDataFrame(feed[part::3], FEED)
            rows.coalesce(1).write.parquet(f"{landing}/part={part}")
            # Every batch is a run of its own that goes on from the last one's progress.
            jobs.run_to_end(jobs.start_contact_changes(jobs.contact_stream(spark, f"{landing}/*", rows.schema), out, progress))
            if part == 1:
                jobs.compact(spark, jobs.changed_contacts_table(out))
        now = jobs.read_changed_metrics(spark, out)
        daily = {r.metric_date.day: (r.total_rows, r.unique_valid_emails, r.total_opens) for r in now.daily.collect()}
        assert daily == {1: (1, 1, 2.0), 3: (2, 2, 4.0)}
        assert {(r.metric_date.day, r.domain): r.cnt for r in now.domains.collect()} == {(1, "example.com"): 1, (3, "example.com"): 2}
        history = {r.email: (r.occurrences, r.first_seen.day, r.last_seen.day) for r in now.history.collect()}
        assert history == {"a@example.com": (2, 1, 3), "d@example.com": (1, 3, 3)}


def test_export_times(spark, tmp_path):
    cases = {
        "2025-03-04": ("2025-03-04T00:00:00", None), " 04/03/2025 ": ("2025-03-04T00:00:00", None),
        "04/03/2025 07:08": ("2025-03-04T07:08:00", None), "2025-03-04T07:08:09.5-05:00": ("2025-03-04T07:08:09.500000", None),
        "2025-03-04 07:08Z": ("2025-03-04T07:08:00", None), "2024-02-29 23:59:59.123456": ("2024-02-29T23:59:59.123456", None),
        "30/02/2025": (None, "impossible"), "2025-13-01": (None, "impossible"), "0000-01-01": (None, "impossible"),
        "2025-01-01 24:00": (None, "impossible"), "2025-01-01 10:00:60": (None, "impossible"), None: (None, "missing"),
        "  ": (None, "missing"), "4/3/2025": (None, "unreadable"), "2025-03-04  07:08": (None, "unreadable"),
        "2025-03-04Z": (None, "unreadable"), "2025-03-04 07:08.5": (None, "unreadable"), "ayer": (None, "unreadable"),
    }
    df = spark.createDataFrame([(t, "a@example.com", t) for t in cases] * 2, "id string, Email string, Referido_en_fecha string")
    store = TableStore(spark, f"{tmp_path}/store")
    got = export_load.load_contact_export(df, store).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        assert (row.Fecha_de_creacion and row.Fecha_de_creacion.isoformat(), row.problem) == cases[row.id], row.id
    assert store.read("contacts").columns == ["id", "Email", "Fecha_de_creacion"]
    assert {r.created_text for r in store.read("quarantine").collect()} == {t for t, (time, _) in cases.items() if time is None}
    with pytest.raises(MissingColumnsError):
        export_load.load_contact_export(df.drop("Email"), store)


def test_spellings_of_one_name(spark):
    values = ["Bahía", "Bahi\u0301a", "Bahi\u0301a", " BAHÍA", "Bahia", "Straße", "STRASSE", "ΟΣ", "ος", "", " ", None]
    df = spark.createDataFrame([(v, None, "x") for v in values], "agency string, Destination string, condactivacion string")
    got = {(r.field, r.value): (r.name, r.value_rows, r.name_rows) for r in spellings.unify_dimension_spellings(df).collect()}
    assert got == {
        ("agency", "Bahía"): ("Bahi\u0301a", 1, 4), ("agency", "Bahi\u0301a"): ("Bahi\u0301a", 2, 4),
        ("agency", " BAHÍA"): ("Bahi\u0301a", 1, 4), ("agency", "Bahia"): ("Bahia", 1, 1),
        ("agency", "Straße"): ("STRASSE", 1, 2), ("agency", "STRASSE"): ("STRASSE", 1, 2),
        ("agency", "ΟΣ"): ("ΟΣ", 1, 2), ("agency", "ος"): ("ΟΣ", 1, 2),
        ("condactivacion", "x"): ("x", 12, 12),
    }


def _contacts(spark, rows):
    return spark.createDataFrame(rows, "id long, Email string, agency string, Destination string, condactivacion string, "
                                       "Fecha_de_creacion timestamp_ntz, opens string")


def test_cube_counts_addresses_once_per_group(spark):
    rows = [(1, "a@example.com", "A", None, "x", JAN[0], None), (2, "A@example.com", None, None, "x", JAN[1], None),
            (3, "bad@", "A", "D", "x", None, None)]
    got = {tuple(r)[:5]: tuple(r)[5:] for r in reports.report_cube(_contacts(spark, rows)).collect()}
    assert got["", None, None, None, None] == (3, 3, 2, 1)
    assert got["agency", None, None, None, None] == (1, 1, 1, 1) and got["agency", "A", None, None, None] == (2, 2, 1, 1)
    assert got["month", None, None, None, dt.date(2025, 1, 1)] == (2, 2, 2, 1) and got["month", None, None, None, None] == (1, 1, 0, 0)
    assert len({key[0] for key in got}) == 16
    assert reports.report_cube(_contacts(spark, [])).count() == 0


def test_cube_multiplies_sums_not_addresses(spark):
    # Made-up addresses, each in several groups and some of them without a value.
    rows = [(i, f"a{i % 40}@example.com" if i % 9 else None, "AB"[i % 2], [None, "D", "E"][i % 3], "xyz"[i % 5 % 3], JAN[0] if i % 4 else None, None)
            for i in range(400)]
    cube = reports.report_cube(_contacts(spark, rows))
    groups = {}
    for _, email, *fields, day, _ in rows:
        values = [*fields, day and dt.date(day.year, day.month, 1)]
        for inside in product([True, False], repeat=4):
            name = ",".join(n for n, x in zip(["agency", "Destination", "condactivacion", "month"], inside, strict=True) if x)
            groups.setdefault((name, *(v if x else None for v, x in zip(values, inside, strict=True))), []).append(email)
    assert {tuple(r)[:5]: (r.total, r.unique_sendable) for r in cube.collect()} == {k: (len(v), len(set(v) - {None})) for k, v in groups.items()}
    expands = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expands and not any(re.search(r"\bkey#", line) for line in expands)


@pytest.mark.parametrize("n,learnt", [(27, True), (3, False), (0, False)])
def test_tenths_differ_by_one_contact(spark, n, learnt):
    earlier = [(i, "a@example.com", "AB"[i % 2], None, None, dt.datetime(2024, 1, 1), str(i % 2)) for i in range(20)]
    later = [(100 + i, "a@example.com", "AB"[i % 2], None, None, JAN[0], str(i % 2)) for i in range(n)]
    contacts = classify(_contacts(spark, earlier * learnt + later))
    got = {r.tenth: r for r in propensity.engagement_lift(contacts, dt.date(2025, 1, 1), "id").collect()}
    assert {t: r.contacts for t, r in got.items()} == {t + 1: n // 10 + (t < n % 10) for t in range(10) if n // 10 + (t < n % 10)}
    assert sum(r.openers for r in got.values()) == n // 2
    if learnt:
        assert [got[t].openers for t in range(1, 5)] == [3, 3, 3, 3]


def test_best_scores_hold_the_openers(spark, data_root):
    got = {r.tenth: r for r in catalog.engagement_lift(spark, f"{data_root}/sf0.01").collect()}
    assert sum(got[t].openers for t in (1, 2, 3)) >= 0.42 * sum(r.openers for r in got.values())
