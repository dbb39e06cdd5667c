"""Streaming jobs stopped and restarted between batches count every input exactly once."""

import os

import pytest

from colflow.streaming import merge_table
from colflow.streaming.jobs import read_batches, start_lines_to_pairs
from colflow.streaming.merge_table import ValueCounts, read_sorted_values_table, retired_runs, start_sorted_values_merge
from colflow.streaming.sources import stream_text_lines

FILES = [["a,1", "b,2", "bad"], ["a,-3", "", "b,2"], ["c,7", "a,1", "x,9999999999"]]


def _arrive(folder, i):
    with open(os.path.join(folder, f"in-{i}.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(FILES[i]) + "\n")


def test_pairs_exactly_once_across_restarts(spark, workdir):
    incoming = os.path.join(workdir, "in")
    os.makedirs(incoming)
    out, quarantine, ck = (os.path.join(workdir, d) for d in ("pairs", "quarantine", "ck"))
    for i in range(len(FILES)):
        _arrive(incoming, i)
        q = start_lines_to_pairs(stream_text_lines(spark, incoming, 1), out, quarantine, ck)
        q.awaitTermination()
    # one more restart with nothing new must not add rows
    start_lines_to_pairs(stream_text_lines(spark, incoming, 1), out, quarantine, ck).awaitTermination()
    pairs = sorted((r.key, r.value) for r in read_batches(spark, out, ["key", "value"]).collect())
    assert pairs == sorted([("a", 1), ("b", 2), ("a", -3), ("b", 2), ("c", 7), ("a", 1)])
    bad = sorted(r.line for r in read_batches(spark, quarantine, ["line"]).collect())
    assert bad == sorted(["bad", "", "x,9999999999"])


def _expected_values(files):
    out = {}
    for lines in files:
        for line in lines:
            parts = line.split(",")
            if len(parts) > 1 and parts[1].lstrip("+-").isdigit() and -(2**31) <= int(parts[1]) < 2**31:
                out.setdefault(parts[0], []).append(int(parts[1]))
    return {k: sorted(v) for k, v in out.items()}


def test_sorted_values_merge_across_restarts(spark, workdir):
    incoming = os.path.join(workdir, "in")
    os.makedirs(incoming)
    table, ck = os.path.join(workdir, "table"), os.path.join(workdir, "ck")
    for i in range(len(FILES)):
        _arrive(incoming, i)
        start_sorted_values_merge(stream_text_lines(spark, incoming, 1), table, ck).awaitTermination()
        got = {r.key: r["values"] for r in read_sorted_values_table(spark, table).collect()}
        assert got == _expected_values(FILES[: i + 1])
    start_sorted_values_merge(stream_text_lines(spark, incoming, 1), table, ck).awaitTermination()
    got = {r.key: r["values"] for r in read_sorted_values_table(spark, table).collect()}
    assert got == {"a": [-3, 1, 1], "b": [2, 2], "c": [7]}


def test_sorted_values_survive_a_stop_before_the_record(spark, workdir, monkeypatch):
    incoming, table, ck = (os.path.join(workdir, d) for d in ("in", "table", "ck"))
    os.makedirs(incoming)
    _arrive(incoming, 0)
    start_sorted_values_merge(stream_text_lines(spark, incoming, 1), table, ck).awaitTermination()

    def stopped(*_):
        raise RuntimeError("stopped between write and record")

    _arrive(incoming, 1)
    with monkeypatch.context() as m:
        m.setattr(merge_table, "append_record", stopped)
        with pytest.raises(Exception, match="stopped between"):
            start_sorted_values_merge(stream_text_lines(spark, incoming, 1), table, ck).awaitTermination()
    got = {r.key: r["values"] for r in read_sorted_values_table(spark, table).collect()}
    assert got == _expected_values(FILES[:1])
    start_sorted_values_merge(stream_text_lines(spark, incoming, 1), table, ck).awaitTermination()
    got = {r.key: r["values"] for r in read_sorted_values_table(spark, table).collect()}
    assert got == _expected_values(FILES[:2])


def test_a_batch_writes_its_own_rows_and_runs_merge_by_level(spark, workdir, monkeypatch):
    monkeypatch.setattr(merge_table, "MERGED_AT", 3)
    assert read_sorted_values_table(spark, workdir).count() == 0
    counts, written = ValueCounts(spark, workdir), []
    monkeypatch.setattr(counts, "_write_run", lambda pairs, write=counts._write_run: written.append(pairs.count()) or write(pairs))
    for batch in range(9):
        counts.add(spark.createDataFrame([("hot", batch % 2), ("hot", 7), ("hot", 7), (f"k{batch}", 1)], "key string, value int"), batch)
        counts.add(spark.createDataFrame([("replayed", 1)], "key string, value int"), batch)
    assert written == [3, 3, 3, 6, 3, 3, 3, 6, 3, 3, 3, 6, 12]  # a run per batch, one per three, one per nine
    assert [level for level, _ in counts.runs] == [2]
    got = {r.key: r["values"] for r in read_sorted_values_table(spark, workdir).collect()}
    assert got == {"hot": [0] * 5 + [1] * 4 + [7] * 18} | {f"k{b}": [1] for b in range(9)}
    assert retired_runs(spark, workdir).count() == 12


def test_event_table_stream_exactly_once(spark, workdir):
    from colflow.schemas import EVENT_TABLE_SCHEMA
    from colflow.streaming.jobs import start_events_to_day_table
    from colflow.streaming.sources import stream_parquet

    incoming, table, ck = (os.path.join(workdir, d) for d in ("in", "table", "ck"))
    os.makedirs(incoming)

    def arrive(i, days):
        rows = [{"os": f"f{i}", "event_id": "e", "server_time": f"{d} 00:00:00", "ds": d} for d in days for _ in range(2)]
        spark.createDataFrame(rows, EVENT_TABLE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(workdir, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(workdir, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(workdir, f"tmp{i}", src), os.path.join(incoming, f"batch-{i}.parquet"))

    arrive(0, ["2019-04-01", "2019-04-02"])
    start_events_to_day_table(stream_parquet(spark, incoming, EVENT_TABLE_SCHEMA), table, ck).awaitTermination()
    arrive(1, ["2019-04-02"])
    start_events_to_day_table(stream_parquet(spark, incoming, EVENT_TABLE_SCHEMA), table, ck).awaitTermination()
    start_events_to_day_table(stream_parquet(spark, incoming, EVENT_TABLE_SCHEMA), table, ck).awaitTermination()
    got = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table).groupBy("ds", "os").count().collect()
    assert sorted((r.ds, r.os, r["count"]) for r in got) == [
        ("2019-04-01", "f0", 2), ("2019-04-02", "f0", 2), ("2019-04-02", "f1", 2)
    ]
    assert sorted(d for d in os.listdir(table) if d.startswith("ds=")) == ["ds=2019-04-01", "ds=2019-04-02"]


def test_map_records_stream_exactly_once(spark, workdir):
    from colflow.schemas import PAYOUT_RECORD_FIELDS
    from colflow.streaming.jobs import start_map_records
    from colflow.streaming.sources import stream_parquet

    incoming, out, quarantine, ck = (os.path.join(workdir, d) for d in ("in", "ok", "q", "ck"))
    os.makedirs(incoming)
    schema = "batch string, record map<string,string>"
    good = {f: f"v_{f}" for f in PAYOUT_RECORD_FIELDS}
    # Made-up payout records for the test: two batches of files, one bad record in each.
    batches = [[("b1", good), ("b1", {**good, "remark": "x"})], [("b2", good), ("b2", good), ("b2", {"gid": "1"})]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(incoming, f"load-{i}"))
        for _ in range(2):  # the second run of each round finds nothing new
            start_map_records(stream_parquet(spark, incoming + "/*", spark.createDataFrame([], schema).schema), out, quarantine, ck).awaitTermination()
    ok = sorted(r.batch for r in read_batches(spark, out, ["batch", *PAYOUT_RECORD_FIELDS]).collect())
    assert ok == ["b1", "b2", "b2"]
    bad = sorted(r.reason for r in read_batches(spark, quarantine, ["reason"]).collect())
    assert bad == ["missing_key", "unknown_key"]


def _store_in_files(spark, workdir, name, rows, schema):
    """Store a table as a folder of two files, next to another table that isn't to be read."""
    for table in (name, f"{name}_old"):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(workdir, f"{table}.parquet"))


def test_late_uploads_of_a_table_in_several_files(spark, workdir):
    from colflow.schemas import EVENT_TABLE_SCHEMA
    from colflow.streaming.runs import run_stream_events_to_day_table, run_stream_late_uploads

    # Made-up events for the test: 2019-04-01 00:00:00 UTC, received on that day once and a day later three times.
    days = ["2019-04-01", "2019-04-02", "2019-04-02", "2019-04-02"]
    rows = [{"time": "1554076800000", "server_time": f"{d} 12:00:00", "ds": d} for d in days]
    _store_in_files(spark, workdir, "app_events", rows, EVENT_TABLE_SCHEMA)
    assert [tuple(r) for r in run_stream_late_uploads(spark, workdir).collect()] == [("2019-04-01", 3)]
    assert sorted(r.ds for r in run_stream_events_to_day_table(spark, workdir).collect()) == days


def test_param_entries_of_a_table_in_several_files(spark, workdir):
    from colflow.schemas import EVENT_TABLE_SCHEMA
    from colflow.streaming.runs import run_stream_param_entries

    rows = [{"event_id": e, "server_time": "2019-04-01 12:00:00", "ds": "2019-04-01", "event_paralist": {"a": e, "b": "2"}} for e in "xyz"]
    _store_in_files(spark, workdir, "app_events", rows, EVENT_TABLE_SCHEMA)
    got = run_stream_param_entries(spark, workdir).groupBy("event_id").count().collect()
    assert sorted(tuple(r) for r in got) == [("x", 2), ("y", 2), ("z", 2)]


def test_map_records_of_a_table_in_several_files(spark, workdir):
    from colflow.schemas import PAYOUT_RECORD_FIELDS
    from colflow.streaming.runs import run_stream_map_records

    good = {f: f"v_{f}" for f in PAYOUT_RECORD_FIELDS}  # made-up payout records for the test
    rows = [("b1", good), ("b2", good), ("b3", {"gid": "1"}), ("b4", good)]
    _store_in_files(spark, workdir, "split_money_maps", rows, "batch string, record map<string,string>")
    assert sorted(r.batch for r in run_stream_map_records(spark, workdir).collect()) == ["b1", "b2", "b4"]


def test_summary_lines_of_a_table_in_several_files(spark, workdir):
    from colflow.streaming.runs import run_stream_summary_to_text

    # Made-up summary rows for the test.
    rows = [(i, "north", 10, "book", 1, "1.50", f"2019-0{i}") for i in (1, 2, 3)]
    schema = "agent_id int, agent_name string, product_id int, product_name string, type int, value string, ds string"
    _store_in_files(spark, workdir, "cp_summary", rows, schema)
    assert sorted(r.ds for r in run_stream_summary_to_text(spark, workdir).collect()) == ["2019-01", "2019-02", "2019-03"]
