"""Streaming jobs: exactly-once ingestion across restarts and line deduplication.

The delivered lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from caudal.plans.delivery import first_arrival
from caudal.streaming import feeds as S
from tests.conftest import assert_same_rows

SCHEMA = "arquivo string, linha long, recebido_em timestamp_ntz, valor string"


def _load(spark, landing, name, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def _t(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_ingest_is_exactly_once_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    first = [("a.csv", 2, _t(0), "x"), ("a.csv", 2, _t(0), "x"), ("a.csv", 3, _t(0), None)]
    second = [("b.csv", 2, _t(5), "y"), ("a.csv", 2, _t(9), "x")]
    schema = spark.createDataFrame([], SCHEMA).schema
    _load(spark, landing, "load1", first)
    S.stream_ingest(spark, os.path.join(landing, "*"), schema, run, "bronze")
    _load(spark, landing, "load2", second)
    S.stream_ingest(spark, os.path.join(landing, "*"), schema, run, "bronze")
    # A restart with nothing new changes nothing.
    table = S.stream_ingest(spark, os.path.join(landing, "*"), schema, run, "bronze")
    assert_same_rows(table.collect(), first + second)


def _expected_dedup(rows, retention_days):
    out, last = [], {}
    for row in sorted(rows, key=lambda r: r[2]):
        line = (row[0], row[1])
        if line not in last or (retention_days is not None and row[2] - last[line] > dt.timedelta(days=retention_days)):
            out.append(row)
            last[line] = row[2]
    return out


def test_stream_dedup_keeps_first_copies_and_expired_lines(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    loads = [
        [("a.csv", 2, _t(0), "x"), ("a.csv", 2, _t(0), "x"), ("a.csv", 3, _t(0), "z")],
        [("a.csv", 2, _t(20), "x"), ("b.csv", 2, _t(20), "y")],
        [("a.csv", 2, _t(90), "x"), ("b.csv", 2, _t(70), "y"), ("c.csv", 2, _t(90), "w")],
        [("a.csv", 3, _t(200), "z"), ("a.csv", 2, _t(120), "x")],
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(loads):
        _load(spark, landing, f"load{i}", rows)
        out = S.stream_dedup(spark, os.path.join(landing, "*"), schema, run, "dedup", 60)
    everything = [r for rows in loads for r in rows]
    assert_same_rows(out.collect(), _expected_dedup(everything, 60))


def test_stream_dedup_without_retention_equals_batch_dedup(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    rows = [("a.csv", 2, _t(0), "x"), ("a.csv", 2, _t(300), "x"), ("b.csv", 2, _t(1), "y")]
    _load(spark, landing, "load0", rows)
    schema = spark.createDataFrame([], SCHEMA).schema
    out = S.stream_dedup(spark, os.path.join(landing, "*"), schema, run, "dedup", None)
    batch = first_arrival(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(out.collect(), batch.collect())


def test_new_lines_are_exchanged_once(spark):
    copies = spark.createDataFrame([("a.csv", 2, _t(0), "x"), ("a.csv", 2, _t(0), "x"), ("a.csv", 2, _t(5), "x")], SCHEMA)
    new = S.first_arrivals(copies, None, 60)
    assert new.count() == 1
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_late_first_copy_is_kept(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    loads = [[("a.csv", 2, _t(100), "x")], [("b.csv", 2, _t(3), "y")], [("b.csv", 2, _t(9), "y")]]
    for i, rows in enumerate(loads):
        _load(spark, landing, f"load{i}", rows)
        out = S.stream_dedup(spark, os.path.join(landing, "*"), schema, run, "dedup", 60)
    assert_same_rows(out.collect(), [("a.csv", 2, _t(100), "x"), ("b.csv", 2, _t(3), "y")])


def test_a_batch_reads_only_the_history_of_its_own_files(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/emitted"
    for i in range(3):
        rows = [(f"{month:02d}.csv", line, _t(i), "x") for month in range(4 * i, 4 * i + 4) for line in range(50)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{table}/{S.BATCH}={i}")
    batch = spark.createDataFrame([("05.csv", 7, _t(9), "x"), ("06.csv", 7, _t(9), "x")], SCHEMA)
    seen = S.emitted_before(spark.read.parquet(table), batch, 3)
    assert {r.arquivo for r in seen.collect()} == {"05.csv", "06.csv"}
    assert "In(arquivo" in seen._jdf.queryExecution().executedPlan().toString()
