"""Device lookups, frequent parameter values, link ranks and record history. All rows are made up for the tests."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from colflow.operators.maps import top_map_values
from colflow.plans.device_history import device_history, events_by_day_and_device, lookup_cost
from colflow.plans.link_rank import rank_documents
from colflow.plans.record_history import merge_deliveries, record_history
from colflow.schemas import EVENT_TABLE_SCHEMA, PAYOUT_RECORD_FIELDS
from colflow.sinks.parquet import ParquetLayout


def test_a_lookup_reads_few_rows(spark, workdir):
    fixed = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_TABLE_SCHEMA}
    device = F.when(F.col("id") % 10 == 0, F.lit("busy")).when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.md5((F.col("id") % 997).cast("string")))
    made = fixed | {"phone_udid": device.alias("phone_udid"), "ds": F.concat(F.lit("2019-04-0"), F.col("id") % 3 + 1).alias("ds"), "server_time": F.col("id").cast("string").alias("server_time")}
    events = spark.range(60_000).select(*made.values()).cache()
    events_by_day_and_device(events, workdir, ParquetLayout(row_group_bytes=1 << 16, bloom_filters=("phone_udid",)))
    for wanted in (events.where("server_time = '5'").first()["phone_udid"], "busy"):
        assert device_history(spark, workdir, wanted).count() == events.where(F.col("phone_udid") == wanted).count() > 0
    read, stored = lookup_cost(spark, workdir, events.where("server_time = '5'").first()["phone_udid"])
    assert stored == 60_000 and 0 < read < stored / 4
    assert lookup_cost(spark, workdir, "zz")[0] == 0 and device_history(spark, workdir, "zz").count() == 0
    assert "EqualTo(phone_udid,zz)" in device_history(spark, workdir, "zz")._jdf.queryExecution().toString()


def test_frequent_values_match_a_full_count(spark):
    chance, maps = random.Random(1), []
    for _ in range(3000):
        maps.append({chance.choice("abc"): chance.choice([None, "", "é", "x " * 50, str(int(chance.paretovariate(0.5)))]) for _ in range(3)})
    frame = spark.createDataFrame([(m,) for m in [*maps, None, {}]], "m map<string,string>")
    counts = Counter(e for m in maps for e in m.items() if e[1] is not None)
    want = []
    for key in "abc":
        ranked = sorted((-n, v.encode(), v) for (k, v), n in counts.items() if k == key)[:4]
        want += [(key, i + 1, v, -n) for i, (n, _, v) in enumerate(ranked)]
    top = top_map_values(frame, "m", 4)
    assert sorted(map(tuple, top.collect())) == sorted(want)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # each task drops what can't be among the first before the shuffle


def test_ranks_solve_their_equation(spark):
    chance = random.Random(4)
    ids = list(range(0, 600, 3))
    forward = {i: [chance.choice([*ids[:5], *ids, None, i, 1]) for _ in range(chance.randint(0, 6))] for i in ids}
    backward = {i: [chance.choice(ids)] if i % 7 == 0 else [] for i in ids}
    rows = [(i, None if i == 30 else (backward[i], forward[i])) for i in ids]
    docs = spark.createDataFrame(rows, "DocId bigint, Links struct<Backward:array<bigint>,Forward:array<bigint>>")
    links = {(a, b) for a in ids for b in forward[a] if a != 30} | {(a, b) for b in ids for a in backward[b] if b != 30}
    links = {(a, b) for a, b in links if a != b and a in forward and b in forward}
    at, n = {d: k for k, d in enumerate(ids)}, len(ids)
    moves, out = np.zeros((n, n)), Counter(a for a, _ in links)
    for a, b in links:
        moves[at[b], at[a]] = 1 / out[a]
    for a in ids:
        if not out[a]:
            moves[:, at[a]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r["DocId"]: r for r in rank_documents(docs).collect()}
    assert [got[i]["rank"] for i in ids] == pytest.approx(want.tolist(), rel=5e-4)
    assert {i: got[i]["links_in"] for i in ids} == {i: sum(b == i for _, b in links) for i in ids}
    assert rank_documents(docs.limit(0)).count() == 0


def _history(deliveries):
    """Periods found by walking over the delivery days of each record."""
    out = []
    for version in {v for v, _ in deliveries}:
        days = sorted({d for v, d in deliveries if v[0] == version[0]})
        start = None
        for day in days:
            there = (version, day) in deliveries
            if there and start is None:
                start = day
            if not there and start is not None:
                out.append((*version, start, day))
                start = None
        if start is not None:
            out.append((*version, start, None))
    return sorted(out, key=str)


def test_history_doesn_t_depend_on_the_order_of_deliveries(spark, workdir):
    chance, first = random.Random(6), datetime.date(2019, 4, 1)
    versions = [(str(g), "1", "", "2", "p", "m", v) for g in range(12) for v in ("1", "1.00", "2")]
    deliveries = {(v, first + datetime.timedelta(days=d)) for v in versions for d in range(9) if chance.random() < 0.4}
    frame = spark.createDataFrame([(*v, d) for v, d in deliveries], ", ".join(f"{f} string" for f in PAYOUT_RECORD_FIELDS) + ", delivered date").cache()
    days = sorted({d for _, d in deliveries})
    chance.shuffle(days)
    for day in [*days, days[0]]:
        merge_deliveries(frame.where(F.col("delivered") == day), workdir)
    assert sorted(map(tuple, record_history(spark, workdir).collect()), key=str) == _history(deliveries)
