"""Physical plan checks: native execution, pushdown, bounded sorts, no products."""

from __future__ import annotations

import pytest

from caudal import jobs
from tests.conftest import data_dir

CORE = [
    "silver_consumption",
    "gold_customers",
    "avg_bill_by_cutoff_status",
    "top_late_heavy_consumers",
    "explore_rows_by_region",
    "unmatched_cutoffs",
    "cutoff_latest_prior_bill",
    "consumption_month_over_month",
    "top_customers_per_city",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_top_k_is_a_bounded_sort(spark):
    plan = _plan(jobs.top_late_heavy_consumers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_unused_columns_are_not_read(spark):
    formatted = _formatted(spark, jobs.late_arrival_summary(spark, data_dir("sf0.001")))
    schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("consumo_m3_str" not in s and "nome_cliente" not in s for s in schemas)
    assert all("mes_referencia_str" in s and "recebido_em" in s for s in schemas)


def test_raw_filters_reach_the_scan(spark):
    formatted = _formatted(spark, jobs.explore_avg_bill_carried_out(spark, data_dir("sf0.001")))
    assert "EqualTo(status_corte,Efetivado)" in formatted


def test_top_per_city_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_customers_per_city(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
