"""Saved layers: counts read back, reruns, a missing Gold table, model tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caudal import jobs
from caudal.plans import pipeline as P
from caudal.plans import quality as Q
from caudal.sources import feeds
from caudal.sources import tables as T
from caudal.sources.tables import MissingTableError
from tests.conftest import data_dir


def test_refresh_twice_gives_same_counts(spark):
    source = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bills, cuts = feeds.consumption_feed(spark, source), feeds.cutoff_feed(spark, source)
    first = dict(P.refresh_all_layers(spark, bills, cuts, root).collect())
    second = dict(P.refresh_all_layers(spark, bills, cuts, root).collect())
    assert first == second
    assert first["consumo_agua_silver"] == bills.count()
    assert first["corte_agua_raw"] == cuts.count()
    assert first["geral_clientes_consumo_cortes_gold"] == jobs.gold_customers(spark, source).count()
    reports = dict(P.gold_analysis_reports(spark, root).collect())
    assert reports["top_late_heavy_consumers"] <= 10
    assert reports["cutoffs_by_region"] == jobs.cutoffs_by_region(spark, source).count()


def test_reports_need_saved_gold(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(MissingTableError):
        P.gold_analysis_reports(spark, root)
    assert not os.path.exists(os.path.join(root, "reports"))


def test_bronze_rejects_a_retyped_feed(spark):
    source = data_dir("odd")
    retyped = feeds.read_table(spark, source, feeds.CUTOFFS).withColumn("tempo_atraso_conta", F.lit(1))
    with pytest.raises(feeds.FeedLayoutError):
        feeds.require_text_columns(retyped, feeds.CUTOFF_COLUMNS, feeds.CUTOFFS)
    with pytest.raises(feeds.FeedLayoutError):
        feeds.require_text_columns(retyped.drop("localidade"), feeds.CUTOFF_COLUMNS, feeds.CUTOFFS)


def test_model_tables_link_to_customers(spark):
    source = data_dir("sf0.001")
    customers = jobs.model_customers(spark, source)
    ids = customers.select("id_cliente")
    assert customers.count() == ids.distinct().count()
    for table in (jobs.model_bills(spark, source), jobs.model_cutoffs(spark, source)):
        assert table.join(ids, "id_cliente", "left_anti").count() == 0
    bills = jobs.model_bills(spark, source)
    assert bills.count() == bills.select("id_conta").distinct().count()


@pytest.mark.parametrize("rows", [None, 0])
def test_audits_counted_during_the_write_equal_those_of_the_saved_tables(spark, rows):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bills, cutoffs = feeds.consumption_feed(spark, source), feeds.cutoff_feed(spark, source)
    P.write_bronze(*(feed if rows is None else feed.limit(rows) for feed in (bills, cutoffs)), root)
    audits = P.write_silver(spark, root)
    for name, audit, table in (("audit_consumption_nulls", Q.audit_consumption_nulls, P.SILVER_BILLS), ("audit_cutoff_nulls", Q.audit_cutoff_nulls, P.SILVER_CUTOFFS)):
        saved = audit(T.read_saved_table(spark, T.layer_path(root, T.SILVER, table))).first().asDict()
        assert audits[name] == saved and (None in saved.values()) == (rows == 0)
