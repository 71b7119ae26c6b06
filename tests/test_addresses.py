"""Jobs on addresses and the quality watch, on small hand-made rows. All addresses are made up."""

import datetime as dt

from mailpulse.operators import addresses, reports, watch
from mailpulse.sources.tables import MetricTables

SCHEMA = (
    "Email string, agency string, Destination string, condactivacion string, Localizador string, "
    "Fecha_de_creacion timestamp_ntz, opens string, clicks string, loaded_at timestamp_ntz"
)


def rows(spark, *given):
    """Contact rows from (address, agency, locator, creation day or None)."""
    at = dt.datetime(2025, 5, 1)
    made = [(e, a, None, None, b, d and dt.datetime.fromisoformat(d), "1", None, at) for e, a, b, d in given]
    return spark.createDataFrame(made, SCHEMA)


def test_mailing_list_takes_the_latest_row(spark):
    df = rows(
        spark, ("Ana@example.com", "A", "L1", "2025-01-02"), ("ana@example.com ", "B", "L2", "2025-01-02"),
        ("ana@example.com", "Z", "L9", None), ("info@example.com", "A", "L1", "2025-01-02"),
        ("info.desk@example.com", None, None, None), ("bad@", "A", "L1", "2025-01-02"),
    )
    got = {r.email: (r.occurrences, r.agency, r.Localizador) for r in addresses.sendable_contacts(df).collect()}
    assert got == {"ana@example.com": (3, "B", "L2"), "info.desk@example.com": (1, None, None)}


def test_bookings_out_of_reach(spark):
    df = rows(
        spark, ("bad@", "B", "L1", "2025-01-02"), (None, "A", "L1", None), ("", None, "L1", "2025-02-01"),
        ("bad@", "A", "L2", None), ("ana@example.com", "A", "L2", None), (None, None, "L3", None), (None, "A", "", None),
    )
    got = {r.Localizador: tuple(r)[1:5] for r in addresses.unreachable_bookings(df).collect()}
    assert got == {"L1": (3, 2, 1, ["A", "B"]), "L3": (1, 1, 0, [])}


def test_misspelt_domains(spark):
    good = [(f"u{i}@example.com", None, None, None) for i in range(150)] + [(f"u{i}@example.org", None, None, None) for i in range(100)]
    # One error away from .com; two from both, where more rows win; three away; and the popular ones themselves.
    df = rows(spark, *good, ("u1@exmple.com", None, None, None), ("new@exmple.com", None, None, None),
              ("u2@example.cg", None, None, None), ("u3@exa.com", None, None, None))
    got = {r.domain: tuple(r)[1:] for r in addresses.misspelt_domains(df).collect()}
    assert got == {"exmple.com": ("example.com", 1, 2, 2, 1), "example.cg": ("example.com", 2, 1, 1, 1)}


def test_addresses_inside_malformed_text(spark):
    df = rows(
        spark, ("a@example.com; B@example.com.", None, None, None), ("a@example.com; B@example.com.", None, None, None),
        ("c@exam​ple.com", None, None, None), ("b@example.com", None, None, None), ("x y@example.com", None, None, None),
        ("d@example.com,D@example.com", None, None, None),
    )
    got = {(r.malformed, r.email): (r.affected_rows, r.known) for r in addresses.repair_malformed_emails(df).collect()}
    assert got == {
        ("a@example.com; B@example.com.", "a@example.com"): (2, False), ("a@example.com; B@example.com.", "b@example.com"): (2, True),
        ("c@exam​ple.com", "c@example.com"): (1, False), ("d@example.com,D@example.com", "d@example.com"): (1, False),
    }


def test_weeks_without_rows_still_count_as_weeks(spark):
    monday = dt.date(2025, 1, 6)
    valid = [("a@example.com", "A", None, str(monday))] * 98
    bad = [("bad@", "A", None, str(monday + dt.timedelta(weeks=w))) for w in (8, 17) for _ in range(10)]
    got = {r.week: r for r in watch.agency_quality_drops(rows(spark, *valid, *bad)).collect()}
    first, eighth, late = (got[monday + dt.timedelta(weeks=w)] for w in (0, 8, 17))
    assert (first.base_share, first.z, first.dropped) == (None, None, False)
    assert eighth.base_share == 0.99 and eighth.dropped
    assert late.base_share is None  # nine weeks after the last rows


def test_audit_finds_planted_errors(spark):
    df = rows(spark, ("a@example.com", None, None, "2025-01-01"), ("b@example.com", None, None, "2025-01-02"))
    day = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    measures = "total_rows long, with_email long, valid_emails long, invalid_emails long, duplicates_extra_rows long, "
    measures += "unique_valid_emails long, sendable_emails long, total_opens double, total_clicks double"
    daily = spark.createDataFrame([(day[0], 1, 1, 1, 0, 0, 1, 1, 1.0 + 1e-12, 0.0), (day[2], 5, 1, 1, 0, 0, 1, 1, 1.0, 0.0)], f"metric_date date, {measures}")
    domains = spark.createDataFrame([(d, "example.com", 1) for d in day[:2]], "metric_date date, domain string, cnt long")
    history = spark.createDataFrame([("a@example.com", 1, None, day[0]), ("b@example.com", 1, day[1], day[1])],
                                    "email string, occurrences long, first_seen date, last_seen date")
    got = sorted(tuple(r) for r in watch.audit_stored_metrics(df, MetricTables(daily, domains, history)).collect())
    assert got == [("stored_daily", day[1], None, "missing", None, 1), ("stored_daily", day[2], None, "extra", 5, None),
                   ("stored_history", None, "a@example.com", "changed", 1, 1)]


def test_any_page_without_sorting_the_history(spark, monkeypatch):
    monkeypatch.setattr(reports, "_SORTED_AT_ONCE", 5)
    made = [(f"{'same' * (i % 3)}{i * 7919 % 1000:03d}@example.com", 1 + (i % 50 == 0) * (i % 7)) for i in range(1000)]
    history = spark.createDataFrame([(*m, None, None) for m in made], "email string, occurrences long, first_seen date, last_seen date")
    order = sorted(made, key=lambda m: (-m[1], m[0]))
    for page, size in ((0, 10), (1, 10), (63, 10), (99, 10), (100, 10), (1, 600)):
        got = reports.email_history_ranked(history, page, size).orderBy("rank").collect()
        assert [(r.email, r.occurrences) for r in got] == order[page * size : (page + 1) * size]
        assert [r.rank for r in got] == list(range(page * size + 1, page * size + 1 + len(got)))
