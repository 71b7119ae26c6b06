"""Locator-linked groups against a union-find over the collected rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import groups, prepare
from mailpulse.sources.tables import read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_groups_match_union_find(spark, data_root, scale):
    c = prepare.classify(read_table(spark, f"{data_root}/{scale}", "contact_rows"))
    rows = c.where("key IS NOT NULL").select("key", "Localizador").collect()
    find = _union_find(
        [("a" + r.key, "l" + r.Localizador) for r in rows if r.Localizador not in (None, "")]
    )
    keys = {r.key for r in rows}
    members = {}
    for k in keys:
        members.setdefault(find("a" + k), []).append(k)
    want = {}
    for ks in members.values():
        for k in ks:
            want[k] = (min(ks), len(ks))
    got = {r.email: (r.group_id, r.group_size) for r in groups.locator_contact_groups(c).collect()}
    assert got == want


def test_chain_and_isolated_nodes(spark):
    # Made-up rows: a chain a-b-c-d linked through locators, plus an isolated address.
    rows = [("a@x.io", "L1"), ("b@x.io", "L1"), ("b@x.io", "L2"), ("c@x.io", "L2"),
            ("c@x.io", "L3"), ("d@x.io", "L3"), ("e@x.io", None), ("e@x.io", ""), ("bad", "L1")]
    df = spark.createDataFrame(rows, "Email string, Localizador string").selectExpr(
        "Email", "Localizador", "CAST(NULL AS TIMESTAMP_NTZ) AS Fecha_de_creacion"
    )
    got = {r.email: (r.group_id, r.group_size)
           for r in groups.locator_contact_groups(prepare.classify(df)).collect()}
    assert got == {"a@x.io": ("a@x.io", 4), "b@x.io": ("a@x.io", 4), "c@x.io": ("a@x.io", 4),
                   "d@x.io": ("a@x.io", 4), "e@x.io": ("e@x.io", 1)}


def test_a_large_group_is_spread_over_tasks(spark, monkeypatch):
    # Made-up rows: one locator shared by all addresses, and one address on many locators.
    monkeypatch.setattr(groups, "_ROWS_TOGETHER", 100)
    rows = [(f"a{i:04}@x.io", "L") for i in range(2000)] + [("a0000@x.io", f"M{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "Email string, Localizador string").selectExpr(
        "Email", "Localizador", "CAST(NULL AS TIMESTAMP_NTZ) AS Fecha_de_creacion"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = groups.locator_contact_groups(prepare.classify(df)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert {(r.group_id, r.group_size) for r in found} == {("a0000@x.io", 2000)} and len(found) == 2000
    assert max(Counter(r.task for r in found).values()) < 1000
