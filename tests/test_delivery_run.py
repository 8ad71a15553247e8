"""Monthly runs over made-up CSV files: a wrong header, a late file, a month run twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from caudal.plans import layers as L
from caudal.plans import pipeline as P
from caudal.plans.delivery_run import execution_notes, run_month
from caudal.sources import feeds
from caudal.sources import tables as T
from tests.conftest import assert_same_rows

BILLS, CUTOFFS = ",".join(feeds.CONSUMPTION_HEADERS), ",".join(feeds.CUTOFF_HEADERS)


def _file(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_runs_accept_reject_and_keep_gold_up_to_date(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root, months = f"{run}/tables", [dt.date(2024, m, 1) for m in (1, 2, 3)]
    ana, bia = "Sul,Anil,Centro,12.5,80.00,8.00,Ana,01/2024,10/01/2024", "Sul,Anil,Alto,3,10.00,2.00,Bia,01/2024,10/01/2024"
    _file(f"{run}/1", "b1.csv", BILLS, ana, ana)
    _file(f"{run}/1", "b2.csv", BILLS.replace("Cidade", "Town"), bia)
    _file(f"{run}/2", "c1.csv", CUTOFFS, "ana,30,20/02/2024,Efetivado,Anil - Centro")
    _file(f"{run}/3", "b2.csv", BILLS, bia)
    delivered = [{feeds.CONSUMPTION: f"{run}/1/*.csv"}, {feeds.CUTOFFS: f"{run}/2/*.csv"}, {feeds.CONSUMPTION: f"{run}/3/*.csv"}]
    for month, files in [*zip(months, delivered, strict=True), (months[0], delivered[0])]:
        run_month(spark, files, root, month)
    notes = sorted(tuple(r) for r in execution_notes(spark, root).collect())
    assert [n[:4] for n in notes] == [(months[0], 1, 1, 2), (months[1], 1, 0, 2), (months[2], 1, 0, 3)]
    assert [round(n[4], 6) for n in notes] == [10.0, 10.0, round(40 / 3, 6)]
    bills = T.csv_scan(spark, f"{run}/1/b1.csv", feeds.CONSUMPTION_HEADERS, feeds.CONSUMPTION_COLUMNS)
    bills = bills.union(T.csv_scan(spark, f"{run}/3/b2.csv", feeds.CONSUMPTION_HEADERS, feeds.CONSUMPTION_COLUMNS))
    cutoffs = T.csv_scan(spark, f"{run}/2/c1.csv", feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)
    gold = T.read_saved_table(spark, T.layer_path(root, T.GOLD, P.GOLD))
    assert_same_rows(gold.collect(), L.gold_customers(L.silver_consumption(bills), L.silver_cutoffs(cutoffs)).collect())
    refused = spark.read.parquet(f"{root}/quarentena/{feeds.CONSUMPTION}/mes=2024-01-01").collect()
    assert len(refused) == 2 and all("header" in r.motivo and r.arquivo_csv.endswith("b2.csv") for r in refused)
