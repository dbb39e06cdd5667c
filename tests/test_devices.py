"""Devices behind the event log. All rows are made up for the tests."""

import random

from colflow.operators.components import connected_components
from colflow.plans.devices import channel_return, phones, retention
from colflow.plans.statements import payout_statements
from colflow.schemas import EVENT_TABLE_SCHEMA, SUMMARY_SCHEMA

IDS = "phone_udid string, phone_imei string, phone_mac string"


def _groups(rows):
    """Join ids one row after the other; returns the least id of each group."""
    group = {d: {d} for d, *_ in rows if d is not None}
    for column in (1, 2):
        for value in {r[column] for r in rows} - {None, "", "000000000000000", "02:00:00:00:00:00"}:
            together = set().union(*(group[r[0]] for r in rows if r[column] == value and r[0] is not None))
            group.update(dict.fromkeys(together, together))
    return {d: min(g) for d, g in group.items()}


def test_phones_match_brute_force(spark):
    dice = random.Random(3)
    pick = lambda kind, n: dice.choice([None, "", "000000000000000", "02:00:00:00:00:00", *[f"{kind}{dice.randrange(n)}" for _ in range(8)]])
    rows = [(dice.choice([None, *[f"d{dice.randrange(300)}" for _ in range(20)]]), pick("x", 400), pick("x", 400)) for _ in range(350)]
    want = _groups(rows)
    assert dict(phones(spark.createDataFrame(rows, IDS)).collect()) == want
    assert 20 < len(set(want.values())) < len(want) - 20


def test_a_value_that_most_devices_share_and_a_long_chain(spark):
    shared = [(f"s{i}", "same", None) for i in range(5000)]
    chain = [(f"c{i:03}", f"i{i // 2}", f"m{(i + 1) // 2}") for i in range(200)]
    got = dict(phones(spark.createDataFrame(shared + chain, IDS)).collect())
    assert len(got) == 5200 and set(got.values()) == {"s0", "c000"}


def test_an_imei_doesn_t_match_a_mac(spark):
    rows = [("a", "1", None), ("b", None, "1"), ("c", None, None)]
    assert dict(phones(spark.createDataFrame(rows, IDS)).collect()) == {"a": "a", "b": "b", "c": "c"}


def test_components_of_texts_and_of_nothing(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "d"), ("e", None)], "x string, y string")
    assert dict(connected_components(edges).collect()) == {"a": "a", "b": "a", "c": "a"}
    assert connected_components(edges.where("false")).count() == 0


def test_reports_on_empty_tables(spark):
    events = spark.createDataFrame([], EVENT_TABLE_SCHEMA)
    for report in (phones, retention, channel_return):
        assert report(events).count() == 0
    assert payout_statements(spark.createDataFrame([], SUMMARY_SCHEMA)).count() == 0


def test_statement_without_values(spark):
    rows = [(1, None, 7, "p", None, 0, "2019-02"), (1, None, 5, "p", None, 0, "2019-02"), (1, "n", 5, "p", 2, 0, "2019-03"), (1, "n", 5, "p", 3, 0, "2020-01")]
    summary = spark.createDataFrame(rows, "agent_id int, agent_name string, product_id int, product_name string, value int, type int, ds string")
    got = {r["ds"]: r for r in payout_statements(summary.withColumn("value", summary["value"].cast("decimal(18,2)"))).collect()}
    assert got["2019-02"]["agent_name"] is None and got["2019-02"]["total"] is None and got["2019-02"]["year_total"] is None
    assert [line["product_id"] for line in got["2019-02"]["lines"]] == [5, 7]
    assert got["2019-03"]["year_total"] == 2 and got["2020-01"]["year_total"] == 3
