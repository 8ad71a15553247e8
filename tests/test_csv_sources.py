"""CSV deliveries: header checks, text kept as delivered, encodings, layers from CSV folders.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from caudal.plans import layers as L
from caudal.plans import pipeline as P
from caudal.plans.type_profile import type_profile
from caudal.sources import feeds, tables

HEADER = ",".join(feeds.CUTOFF_HEADERS)
ROWS = [
    "ana lima,30,20/11/2024,Efetivado,Recife - Centro",
    "José Araújo, 45.7 ,,Pendente ,São Paulo - Vila Nova",
    ",n/d,15/01/25,EFETIVADO,",
]


def _write(text: str, encoding: str = "utf-8") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "corte_agua.csv")
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_csv_scan_renames_by_position_and_keeps_text(spark):
    path = _write("\n".join([HEADER, *ROWS]) + "\n")
    df = tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)
    assert df.columns == list(feeds.CUTOFF_COLUMNS)
    rows = df.collect()
    assert len(rows) == 3
    assert rows[1].tempo_atraso_conta == " 45.7 "
    silver = L.silver_cutoffs(df).collect()
    assert silver[1].tempo_atraso_dias == 45 and silver[1].cidade_corte_derivada == "sãopaulo"


@pytest.mark.parametrize(
    "header",
    [HEADER + ",Extra", HEADER.rsplit(",", 1)[0], ",".join(reversed(feeds.CUTOFF_HEADERS)), HEADER.replace("Status", "Estado")],
    ids=["extra", "short", "reordered", "renamed"],
)
def test_csv_scan_rejects_a_wrong_header(spark, header):
    path = _write("\n".join([header, *[r + ",x" for r in ROWS]]) + "\n")
    with pytest.raises(feeds.FeedLayoutError):
        tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)


def test_csv_scan_reads_latin1(spark):
    path = _write("\n".join([HEADER, ROWS[1]]) + "\n", encoding="iso-8859-1")
    row = tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS, encoding="ISO-8859-1").first()
    assert row.nome_cliente == "José Araújo"


def test_header_only_file_gives_no_rows(spark):
    path = _write(HEADER + "\n")
    assert tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS).count() == 0


def test_inferred_scan_keeps_headers(spark):
    path = _write("\n".join([HEADER, "ana,30,2024-11-20,Efetivado,Recife - Centro"]) + "\n")
    df = tables.csv_scan_inferred(spark, path)
    assert df.columns == list(feeds.CUTOFF_HEADERS)
    assert dict(df.dtypes)["Tempo de Atraso da Conta"] == "int"


def _deliver(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_layers_and_reports_from_csv_folders(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bill_header = ",".join(feeds.CONSUMPTION_HEADERS)
    bills = _deliver(f"{run}/bills", "a.csv", [bill_header, 'Sul,Anil,Centro,12.5,80.00,8.00," Ana ""A"", Lima",03/2024,10/03/2024dd', "Sul,Anil,Alto,n/d,,,007,03/2024,"])
    _deliver(bills, "b.csv", [bill_header, 'Sul,Anil,"Vila\nNova",3,10.00,1.00,,04/2024,10/04/2024'])
    cutoffs = _deliver(f"{run}/cutoffs", "c.csv", [HEADER, '"ana ""a"", lima",40,20/03/2024,Efetivado,Anil - Centro'])
    gold = P.ingest_csv_deliveries(spark, bills, cutoffs, f"{run}/out").orderBy("bairro").collect()
    assert [(r.nome_cliente, r.bairro, r.consumo_m3, r.tempo_atraso_dias) for r in gold] == [
        ("007", "alto", None, None), ('ana "a", lima', "centro", Decimal("12.500"), 40), (None, "vila\nnova", Decimal("3.000"), None),
    ]
    rows = {(r.relatorio, r.grupo): r.valor for r in P.explore_csv_deliveries(spark, bills, cutoffs, f"{run}/out").collect()}
    assert rows["explore_rows_by_region", "Sul"] == 3.0
    assert rows["explore_avg_bill_carried_out", None] == 80.0
    assert ("explore_top_consumers", "007") in rows

    _deliver(cutoffs, "d.csv", ["Localidade," + HEADER.rsplit(",", 1)[0], "Anil - Centro,ana,1,,"])
    with pytest.raises(feeds.FeedLayoutError):
        P.ingest_csv_deliveries(spark, bills, cutoffs, f"{run}/refused")
    assert not os.path.exists(f"{run}/refused")


def test_a_header_further_down_is_no_header(spark):
    path = _write("\n".join([ROWS[0], HEADER, *ROWS[1:]]) + "\n")
    with pytest.raises(feeds.FeedLayoutError):
        tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)
    path = _write("\n".join([HEADER, ROWS[0], HEADER]) + "\n")
    assert tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS).count() == 2


def test_work_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, monkeypatch):
    roots = set()
    for folder in ("/tmp", "/"):
        monkeypatch.chdir(folder)
        roots.add(tables.work_root(spark, "s3a://bucket/water", "ids"))
    assert len(roots) == 1


def test_type_profile_goes_by_the_majority(spark):
    columns = {
        "n": ["1", " -2 ", "+3", "n/d", "", None],
        "m³": ["1.5", "2", "3,1", "4.25\t", "5.", "6.0", "7"],
        "dia": ["31/01/2024", "2024-02-29", "31/02/2024", " 01/03/2024 ", "5/3/2024", "0000-01-01", "01/01/0001"],
        "half": ["1", "x", "2", "y", None, None, None],
        "nothing": ["", None],
    }
    rows = [[v[i] if i < len(v) else None for v in columns.values()] for i in range(7)]
    found = type_profile(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)))
    assert [tuple(r) for r in found.collect()] == [
        ("n", "inteiro", 4, 1, "n/d"),
        ("m³", "decimal", 7, 2, "3,1"),
        ("dia", "data", 7, 3, "0000-01-01"),
        ("half", "texto", 4, 0, None),
        ("nothing", "texto", 0, 0, None),
    ]


def test_only_headers_are_exchanged(spark):
    """However large the files are, dropping their headers moves no data row."""
    path = _write("\n".join([HEADER, *ROWS, HEADER]) + "\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = tables.csv_scan(spark, path, feeds.CUTOFF_HEADERS, feeds.CUTOFF_COLUMNS)
        assert df.count() == 4
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "FileScan parquet" in plan
