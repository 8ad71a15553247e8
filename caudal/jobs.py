"""Job entry points: each takes a session and the folder holding the tables.

Each function reads the feeds it needs from ``source_dir`` (Parquet tables
named ``consumo_agua``, ``corte_agua`` and ``cadastro_cliente``), builds its
plan and returns the result as a lazy DataFrame.  Jobs that save tables
write them under the session's shared folder (``spark.checkpoint.dir``) and
return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caudal.plans import customer_groups as CG
from caudal.plans import customer_history as CH
from caudal.plans import customers as CU
from caudal.plans import cutoff_risk as CR
from caudal.plans import cutoff_survival as SV
from caudal.plans import delinquency as DL
from caudal.plans import delivery as D
from caudal.plans import explore as X
from caudal.plans import forecast as FC
from caudal.plans import identity as ID
from caudal.plans import incremental_gold as IG
from caudal.plans import layers as L
from caudal.plans import load_summaries as LS
from caudal.plans import matched_totals as MT
from caudal.plans import model as M
from caudal.plans import pipeline as P
from caudal.plans import quality as Q
from caudal.plans import registry as RG
from caudal.plans import reports as R
from caudal.plans import trends as TR
from caudal.plans import upsert as UP
from caudal.sources import catalog as CA
from caudal.sources import feeds
from caudal.sources import tables as T

log = logging.getLogger(__name__)


def _silver_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.silver_consumption(L.bronze_consumption(feeds.consumption_feed(spark, source_dir)))


def _silver_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.silver_cutoffs(L.bronze_cutoffs(feeds.cutoff_feed(spark, source_dir)))


def _silver(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir)


def _feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir)


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.explore_joined_by_name(feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir))


# Layers


def _saved_layers(spark: SparkSession, source_dir: str, job: str, symmetric: bool = False) -> str:
    """Save Bronze, then Silver from saved Bronze, then Gold from saved Silver.

    Each job saves under its own folder, so no job overwrites files that a
    DataFrame returned by another job still reads.
    """
    root = T.work_root(spark, source_dir, job)
    P.write_bronze(feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir), root)
    audits = P.write_silver(spark, root)
    for name, values in audits.items():
        log.info("%s: %s", name, values)
    P.write_gold(spark, root, symmetric=symmetric, name=P.GOLD + ("_simetrico" if symmetric else ""))
    return root


def silver_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save Silver bills cleaned from saved Bronze; the saved table, read back."""
    root = T.work_root(spark, source_dir, "silver_consumption")
    bronze = T.save_and_reload(L.bronze_consumption(feeds.consumption_feed(spark, source_dir)), T.layer_path(root, T.BRONZE, P.BRONZE_BILLS))
    return T.save_and_reload(L.silver_consumption(bronze), T.layer_path(root, T.SILVER, P.SILVER_BILLS))


def silver_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save Silver cutoffs cleaned from saved Bronze; the saved table, read back."""
    root = T.work_root(spark, source_dir, "silver_cutoffs")
    bronze = T.save_and_reload(L.bronze_cutoffs(feeds.cutoff_feed(spark, source_dir)), T.layer_path(root, T.BRONZE, P.BRONZE_CUTOFFS))
    return T.save_and_reload(L.silver_cutoffs(bronze), T.layer_path(root, T.SILVER, P.SILVER_CUTOFFS))


def matched_bills_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill-cutoff pairs of the same name, city and neighbourhood."""
    return L.matched_bills_cutoffs(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


def matched_bills_cutoffs_symmetric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill-cutoff pairs with places compared free of spaces on both sides."""
    return L.matched_bills_cutoffs(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir), symmetric=True)


def gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save Gold built from the saved Silver tables; the saved table, read back."""
    root = _saved_layers(spark, source_dir, "gold_customers")
    gold = T.read_saved_table(spark, T.layer_path(root, T.GOLD, P.GOLD))
    log.info("%s: %d rows", P.GOLD, gold.count())
    return gold


def gold_customers_symmetric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the Gold variant with space-free place matching; read back."""
    root = _saved_layers(spark, source_dir, "gold_customers_symmetric", symmetric=True)
    return T.read_saved_table(spark, T.layer_path(root, T.GOLD, P.GOLD + "_simetrico"))


# Gold reports


def top_late_heavy_consumers(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.top_late_heavy_consumers(*_silver(spark, source_dir))


def avg_consumption_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.avg_consumption_by_neighborhood(*_silver(spark, source_dir))


def avg_bill_by_cutoff_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.avg_bill_by_cutoff_status(*_silver(spark, source_dir))


def avg_tax_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.avg_tax_percent(*_silver(spark, source_dir))


def cutoffs_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.cutoffs_by_region(*_silver(spark, source_dir))


def cutoffs_by_region_symmetric(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.cutoffs_by_region(*_silver(spark, source_dir), symmetric=True)


# Exploratory path


def explore_joined_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return _joined(spark, source_dir)


def explore_top_consumers(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.explore_top_consumers(*_feeds(spark, source_dir))


def explore_avg_consumption_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.explore_avg_consumption_by_neighborhood(*_feeds(spark, source_dir))


def explore_avg_bill_carried_out(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.explore_avg_bill_carried_out(*_feeds(spark, source_dir))


def explore_avg_tax_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.explore_avg_tax_percent(*_feeds(spark, source_dir))


def explore_rows_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.explore_rows_by_region(*_feeds(spark, source_dir))


# Quality checks


def audit_consumption_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.audit_consumption_nulls(_silver_bills(spark, source_dir))


def audit_cutoff_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.audit_cutoff_nulls(_silver_cutoffs(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_profile(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


def rejected_consumption_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list of unparseable bill values, saved and read back."""
    rejected = Q.rejected_consumption_values(feeds.consumption_feed(spark, source_dir))
    path = T.layer_path(T.work_root(spark, source_dir, "quarantine"), T.SILVER, "consumo_agua_rejeitados")
    return T.save_and_reload(rejected, path)


def rejected_cutoff_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list of unparseable cutoff values, saved and read back."""
    rejected = Q.rejected_cutoff_values(feeds.cutoff_feed(spark, source_dir))
    path = T.layer_path(T.work_root(spark, source_dir, "quarantine"), T.SILVER, "corte_agua_rejeitados")
    return T.save_and_reload(rejected, path)


def status_spelling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.status_spelling_report(feeds.cutoff_feed(spark, source_dir))


def implausible_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.implausible_bills(_silver_bills(spark, source_dir))


def unmatched_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unmatched_cutoffs(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


# Deliveries


def dedup_consumption_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered bill line, saved as a deduplicated Bronze table."""
    dedup = D.first_arrival(feeds.consumption_feed(spark, source_dir))
    path = T.layer_path(T.work_root(spark, source_dir, "dedup"), T.BRONZE, "consumo_agua_dedup")
    return T.save_and_reload(dedup, path)


def dedup_cutoff_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered cutoff line, saved as a deduplicated Bronze table."""
    dedup = D.first_arrival(feeds.cutoff_feed(spark, source_dir))
    path = T.layer_path(T.work_root(spark, source_dir, "dedup"), T.BRONZE, "corte_agua_dedup")
    return T.save_and_reload(dedup, path)


def duplicate_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.duplicate_feed_lines(feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir))


def file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.file_manifest(feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir))


def late_arrival_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.late_arrival_summary(feeds.consumption_feed(spark, source_dir))


# Trends


def monthly_consumption_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.monthly_consumption_by_region(_silver_bills(spark, source_dir))


def monthly_consumption_pivot_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.monthly_consumption_pivot_by_region(_silver_bills(spark, source_dir))


def consumption_rollup_region_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.consumption_rollup_region_city(_silver_bills(spark, source_dir))


def consumption_percentiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.consumption_percentiles_by_city(_silver_bills(spark, source_dir))


def distinct_customers_by_city_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.distinct_customers_by_city_approx(_silver_bills(spark, source_dir))


def tax_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.tax_share_by_region(_silver_bills(spark, source_dir))


def consumption_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.consumption_month_over_month(_silver_bills(spark, source_dir))


def billing_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.billing_gaps(_silver_bills(spark, source_dir))


def unusual_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.unusual_consumption(_silver_bills(spark, source_dir))


# Customers


def top_customers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.top_customers_per_city(_silver_bills(spark, source_dir))


def heavy_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.heavy_late_customers(*_silver(spark, source_dir))


def days_late_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.days_late_histogram(_silver_cutoffs(spark, source_dir))


def consumption_lateness_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return MT.consumption_lateness_correlation(*_silver(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.customer_segments(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


def repeat_cutoff_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.repeat_cutoff_customers(_silver_cutoffs(spark, source_dir))


def cutoff_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.cutoff_episodes(_silver_cutoffs(spark, source_dir))


def cutoff_latest_prior_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.cutoff_latest_prior_bill(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


def avg_bill_by_status_attached(spark: SparkSession, source_dir: str) -> DataFrame:
    attached = CU.cutoff_latest_prior_bill(
        _silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir), with_amount=True
    )
    return CU.avg_bill_by_status_attached(attached)


def cutoff_rate_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.cutoff_rate_by_neighborhood(_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir))


# Registry and identity


def registry_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return RG.registry_duplicates(feeds.registry(spark, source_dir))


def registry_link_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return RG.registry_link_customers(_silver_bills(spark, source_dir), feeds.registry(spark, source_dir))


def customer_entity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return RG.customer_entity_components(
        _silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir), feeds.registry(spark, source_dir)
    )


# Layer writes and pipeline runs


def bronze_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save Bronze ``consumo_agua_raw`` and return it read back."""
    bronze = L.bronze_consumption(feeds.consumption_feed(spark, source_dir))
    root = T.work_root(spark, source_dir, "bronze")
    return T.save_and_reload(bronze, T.layer_path(root, T.BRONZE, P.BRONZE_BILLS))


def bronze_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save Bronze ``corte_agua_raw`` and return it read back."""
    bronze = L.bronze_cutoffs(feeds.cutoff_feed(spark, source_dir))
    root = T.work_root(spark, source_dir, "bronze")
    return T.save_and_reload(bronze, T.layer_path(root, T.BRONZE, P.BRONZE_CUTOFFS))


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and save the five layer tables; their row counts."""
    root = T.work_root(spark, source_dir, "layers")
    return P.refresh_all_layers(spark, feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir), root)


def gold_analysis_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the five Gold reports from the Gold table saved by ``refresh_all_layers``."""
    return P.gold_analysis_reports(spark, T.work_root(spark, source_dir, "layers"))


def exploratory_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the five exploratory reports from one name-only join."""
    root = T.work_root(spark, source_dir, "explore")
    return P.exploratory_analysis(
        spark, feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir), root
    )


def preview_layer_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` Gold rows, for a quick look."""
    return L.some_gold_rows(*_silver(spark, source_dir), n)


# Relational model


def _dedup_silver_bills(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return D.delivered_bills(feeds.consumption_feed(spark, source_dir), *columns)


def _dedup_silver_cutoffs(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return D.delivered_cutoffs(feeds.cutoff_feed(spark, source_dir), *columns)


def _model_ids(spark: SparkSession, source_dir: str) -> M.ModelIds:
    return M.saved_ids(spark, *_feeds(spark, source_dir), T.work_root(spark, source_dir, "ids"))


def _fill_customers(spark: SparkSession, source_dir: str, ids: M.ModelIds) -> DataFrame:
    table = M.model_customers(MT.customer_keys(*_silver(spark, source_dir)), ids)
    return CA.replace_model_table(spark, table, CA.CUSTOMERS, T.work_root(spark, source_dir, "model"))


def _with_customers(spark: SparkSession, source_dir: str, table: DataFrame, ids: M.ModelIds) -> DataFrame:
    """Fill the customer table too if it lacks a customer that ``table`` refers to."""
    known = spark.table(f"{CA.DATABASE}.{CA.CUSTOMERS}").select("id_cliente")
    if not table.join(known, "id_cliente", "left_anti").isEmpty():
        _fill_customers(spark, source_dir, ids)
    return table


def model_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill ``consumo_agua.cliente`` and return it."""
    return _fill_customers(spark, source_dir, _model_ids(spark, source_dir))


def model_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill ``consumo_agua.conta_consumo`` and return it."""
    ids = _model_ids(spark, source_dir)
    table = M.model_bills(_dedup_silver_bills(spark, source_dir), _silver_cutoffs(spark, source_dir), ids)
    return _with_customers(spark, source_dir, CA.replace_model_table(spark, table, CA.BILLS, T.work_root(spark, source_dir, "model")), ids)


def model_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill ``consumo_agua.corte`` and return it."""
    ids = _model_ids(spark, source_dir)
    table = M.model_cutoffs(_dedup_silver_cutoffs(spark, source_dir), ids)
    return _with_customers(spark, source_dir, CA.replace_model_table(spark, table, CA.CUTOFFS, T.work_root(spark, source_dir, "model")), ids)


# Forecasts, clusters, risk and identity


def consumption_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumption forecast per city for the three months after the latest one."""
    return FC.consumption_forecast(_dedup_silver_bills(spark, source_dir, "cidade", "mes_referencia", "consumo_m3"))


def consumption_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts of the last half of 2024 beside the true totals."""
    return FC.consumption_forecast_backtest(_dedup_silver_bills(spark, source_dir, "cidade", "mes_referencia", "consumo_m3"))


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The behaviour group of each customer."""
    return customer_clusters_profile(spark, source_dir).select(*CG.KEY, "grupo")


def customer_clusters_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's consumption, bill and lateness with its behaviour group."""
    bills = _dedup_silver_bills(spark, source_dir, *L.BILL_KEY, "consumo_m3", "valor_conta")
    return CG.customer_groups(CG.customer_measures(bills, _silver_cutoffs(spark, source_dir)))


def cutoff_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's risk of a cutoff in the month after the latest bills."""
    return CR.cutoff_risk(*_silver(spark, source_dir))


def cutoff_risk_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk scores of the last half of 2024, which the model hasn't seen, beside the cutoffs."""
    return CR.cutoff_risk_evaluation(*_silver(spark, source_dir))


def delinquency_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cutoff rate and lateness of bills by region, consumption and amount."""
    bills = _dedup_silver_bills(spark, source_dir, "regiao", "consumo_m3", "valor_conta")
    cutoffs = _dedup_silver_cutoffs(spark, source_dir, "status_corte", "tempo_atraso_dias")
    return DL.delinquency_factors(bills, cutoffs, feeds.cutoff_orders(spark, source_dir))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """One identity per customer across bills, cutoffs and the registry."""
    return ID.customer_identity_resolution(
        feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir), feeds.registry(spark, source_dir)
    )


def identity_resolution_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved identities against the registry numbers that cutoff orders name."""
    bills, cutoffs = _feeds(spark, source_dir)
    bills = D.first_arrival(bills.select(*feeds.DELIVERY_COLUMNS, *L.BILL_KEY))
    cutoffs = D.first_arrival(cutoffs.select(*feeds.DELIVERY_COLUMNS, "nome_cliente", "localidade"))
    return ID.identity_resolution_evaluation(bills, cutoffs, feeds.registry(spark, source_dir), feeds.cutoff_orders(spark, source_dir))


def incremental_model_upsert(spark: SparkSession, source_dir: str, period: str = "year") -> DataFrame:
    """Merge the feeds' loads, in arrival order, into the three model tables.

    Loads are committed in steps of one arrival year (or ``quarter`` or ``month``); the
    final tables do not depend on the step size.
    """
    root = T.work_root(spark, source_dir, f"upsert-{period}")
    return UP.apply_loads(spark, *_feeds(spark, source_dir), root, T.work_root(spark, source_dir, "ids"), period)


def incremental_gold_refresh(spark: SparkSession, source_dir: str, period: str = "quarter") -> DataFrame:
    """Merge the feeds' loads, in arrival order, into the saved Gold table; what it held after each year."""
    root = T.work_root(spark, source_dir, f"gold-{period}")
    IG.merge_loads(spark, *_feeds(spark, source_dir), root, period)
    return IG.gold_by_year(spark, root)


def customer_history(spark: SparkSession, source_dir: str, period: str = "year") -> DataFrame:
    """Merge the feeds' loads into the saved customer history; all versions of all customers."""
    root, ids = T.work_root(spark, source_dir, f"history-{period}"), T.work_root(spark, source_dir, "ids")
    CH.merge_history(spark, *_feeds(spark, source_dir), root, ids, period)
    return CH.customer_history(spark, root, ids)


def yearly_city_figures(spark: SparkSession, source_dir: str, period: str = "year") -> DataFrame:
    """Summarize the bill loads not summarized yet; yearly figures per city from the saved summaries."""
    root = T.work_root(spark, source_dir, f"summaries-{period}")
    LS.summarize_loads(spark, feeds.consumption_feed(spark, source_dir), root, period)
    return LS.yearly_city_figures(spark, root)


def time_to_first_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers without a cutoff by region and time since their first bill."""
    return SV.time_to_first_cutoff(*_silver(spark, source_dir))


def rejection_rate_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered values that failed to parse, per delivered file."""
    return Q.rejection_rate_by_file(feeds.consumption_feed(spark, source_dir), feeds.cutoff_feed(spark, source_dir))
