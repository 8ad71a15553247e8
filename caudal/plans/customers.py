"""Customer-level analytics over bills and cutoffs.

A customer is known only by its key: name, city and neighbourhood (on the
cutoff side, the derived city and neighbourhood).  Per-customer windows run
over already aggregated rows (distinct dates or months per key), so a huge
customer never sends its raw rows to one task; joins that bring per-key
results back to raw rows go through the skew-safe pair join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.cleaning import remove_spaces
from caudal.operators.pair_join import pair_join
from caudal.operators.ranking import quantile_cuts, quantile_group
from caudal.plans import layers as L

BILL_KEY = list(L.BILL_KEY)
CUTOFF_KEY = list(L.CUTOFF_KEY)
CARRIED_OUT = "efetivado"
EPISODE_GAP_DAYS = 60
REPEAT_WITHIN_DAYS = 365
TOP_PER_CITY = 5
# Days-late bands: (label, upper bound exclusive), in order; 180 and above is '180+'.
LATENESS_BANDS = (("negativo", 0), ("0-29", 30), ("30-59", 60), ("60-89", 90), ("90-119", 120), ("120-179", 180))
LATENESS_TOP_BAND = "180+"


def top_customers_per_city(silver_bills: DataFrame, k: int = TOP_PER_CITY) -> DataFrame:
    """The ``k`` customers with the largest total consumption in each city.

    The ranking filter becomes a per-partition group limit before the
    shuffle, so each city sends at most ``k`` candidates per task.
    """
    totals = (
        silver_bills.where(
            F.col("cidade").isNotNull() & F.col("nome_cliente").isNotNull() & F.col("consumo_m3").isNotNull()
        )
        .groupBy("cidade", "nome_cliente", "bairro")
        .agg(F.sum("consumo_m3").alias("consumo_total"))
    )
    w = Window.partitionBy("cidade").orderBy(
        F.col("consumo_total").desc(), F.col("nome_cliente").asc(), F.col("bairro").asc_nulls_last()
    )
    return (
        totals.withColumn("posicao", F.row_number().over(w))
        .where(F.col("posicao") <= k)
        .select("cidade", "posicao", "nome_cliente", "bairro", "consumo_total")
    )


def days_late_histogram(silver_cutoffs: DataFrame) -> DataFrame:
    """Cutoffs per status and fixed band of days late."""
    d = F.col("tempo_atraso_dias")
    faixa = F
    for label, upper in LATENESS_BANDS:
        faixa = faixa.when(d < upper, label)
    faixa = faixa.otherwise(LATENESS_TOP_BAND)
    return (
        silver_cutoffs.where(F.col("status_corte").isNotNull() & d.isNotNull())
        .groupBy("status_corte", faixa.alias("faixa"))
        .agg(F.count(F.lit(1)).alias("cortes"))
    )


def customer_segments(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """Customers by consumption quartile and whether they have any cutoff.

    Three exact cut values give the quartiles: a key's quartile is
    ``ceil(4 r / N)``, with ``r`` the keys whose mean is at most its own.
    """
    means = (
        silver_bills.where(F.col("nome_cliente").isNotNull())
        .groupBy(*BILL_KEY)
        .agg(F.avg("consumo_m3").alias("consumo_medio"))
        .where(F.col("consumo_medio").isNotNull())
    )
    cut_keys = silver_cutoffs.select(*[F.col(c).alias(b) for c, b in zip(CUTOFF_KEY, BILL_KEY)]).distinct()
    return means.join(cut_keys.withColumn("__hit", F.lit(True)), BILL_KEY, "left").select(
        *BILL_KEY,
        "consumo_medio",
        quantile_group(F.col("consumo_medio"), quantile_cuts(means, "consumo_medio")).alias("quartil_consumo"),
        F.coalesce(F.col("__hit"), F.lit(False)).alias("tem_corte"),
    )


def _dated_cutoffs(silver_cutoffs: DataFrame) -> DataFrame:
    return silver_cutoffs.where(F.col("nome_cliente").isNotNull() & F.col("data_corte").isNotNull())


def repeat_cutoff_customers(silver_cutoffs: DataFrame, within_days: int = REPEAT_WITHIN_DAYS) -> DataFrame:
    """Customers actually cut off twice or more with at most ``within_days`` between."""
    dates = (
        _dated_cutoffs(silver_cutoffs)
        .where(F.col("status_corte") == CARRIED_OUT)
        .select(*CUTOFF_KEY, "data_corte")
        .distinct()
    )
    w = Window.partitionBy(*CUTOFF_KEY).orderBy("data_corte")
    gaps = dates.withColumn("__gap", F.datediff("data_corte", F.lag("data_corte").over(w)))
    return (
        gaps.groupBy(*CUTOFF_KEY)
        .agg(
            F.count(F.lit(1)).alias("cortes_efetivados"),
            F.min("data_corte").alias("primeiro_corte"),
            F.max("data_corte").alias("ultimo_corte"),
            F.min("__gap").cast("int").alias("menor_intervalo_dias"),
        )
        .where((F.col("cortes_efetivados") >= 2) & (F.col("menor_intervalo_dias") <= within_days))
    )


def cutoff_episodes(silver_cutoffs: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each customer's cutoffs grouped into episodes split by quiet gaps."""
    per_day = _dated_cutoffs(silver_cutoffs).groupBy(*CUTOFF_KEY, "data_corte").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*CUTOFF_KEY).orderBy("data_corte")
    starts = F.when(
        F.lag("data_corte").over(w).isNull() | (F.datediff("data_corte", F.lag("data_corte").over(w)) > gap_days), 1
    ).otherwise(0)
    episodes = per_day.withColumn("__start", starts).withColumn(
        "episodio", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return episodes.groupBy(*CUTOFF_KEY, "episodio").agg(
        F.min("data_corte").alias("inicio"), F.max("data_corte").alias("fim"), F.sum("__n").alias("registros")
    )


def _due_dates(silver_bills: DataFrame) -> DataFrame:
    """One row per named bill key and due date: bill rows and their mean amount."""
    return (
        silver_bills.where(
            F.col("nome_cliente").isNotNull()
            & F.col("cidade").isNotNull()
            & F.col("bairro").isNotNull()
            & F.col("data_vencimento").isNotNull()
        )
        .groupBy(*BILL_KEY, "data_vencimento")
        .agg(F.count(F.lit(1)).alias("contas_no_vencimento"), F.avg("valor_conta").alias("valor_medio"))
    )


def latest_due_on_or_before(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """For each distinct (cutoff key, cutoff date): the key's latest due date on or before it.

    An as-of join done as one ordered window per key over the key's distinct
    due dates and distinct cutoff dates, both bounded by the calendar.
    Output: cutoff key, ``data_corte``, ``data_vencimento``,
    ``contas_no_vencimento``, ``valor_medio``.
    """
    cut_dates = (
        silver_cutoffs.where(
            F.col("nome_cliente").isNotNull()
            & F.col("cidade_corte_derivada").isNotNull()
            & F.col("bairro_corte_derivado").isNotNull()
            & F.col("data_corte").isNotNull()
        )
        .select(*[F.col(c).alias(b) for c, b in zip(CUTOFF_KEY, BILL_KEY)], F.col("data_corte").alias("__d"))
        .distinct()
        .select(*BILL_KEY, "__d", F.lit(1).alias("__kind"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("__due", "date"), ("__cnt", "long"), ("__val", "decimal(22,6)"))])
    )
    due = _due_dates(silver_bills).select(
        *BILL_KEY,
        F.col("data_vencimento").alias("__d"),
        F.lit(0).alias("__kind"),
        F.col("data_vencimento").alias("__due"),
        F.col("contas_no_vencimento").alias("__cnt"),
        F.col("valor_medio").alias("__val"),
    )
    # Bills sort before cutoffs on the same day: "on or before".
    w = Window.partitionBy(*BILL_KEY).orderBy("__d", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    last_bill = F.last(F.when(F.col("__kind") == 0, F.struct("__due", "__cnt", "__val")), ignorenulls=True)
    marked = due.unionByName(cut_dates).withColumn("__b", last_bill.over(w))
    return marked.where(F.col("__kind") == 1).select(
        *[F.col(b).alias(c) for c, b in zip(CUTOFF_KEY, BILL_KEY)],
        F.col("__d").alias("data_corte"),
        F.col("__b.__due").alias("data_vencimento"),
        F.col("__b.__cnt").alias("contas_no_vencimento"),
        F.col("__b.__val").alias("valor_medio"),
    )


def cutoff_latest_prior_bill(
    silver_bills: DataFrame, silver_cutoffs: DataFrame, with_amount: bool = False, **join_options
) -> DataFrame:
    """Each cutoff attached to its customer's latest bill due on or before it.

    One row per cutoff row.  The per-(key, date) answer is joined back to the
    cutoff rows through the skew-safe pair join.  ``with_amount`` adds
    ``valor_medio``, the mean amount of the bills due on the attached date.
    """
    asof = latest_due_on_or_before(silver_bills, silver_cutoffs)
    lookup = asof.select(
        *[F.col(c).alias(f"__a_{c}") for c in CUTOFF_KEY],
        F.col("data_corte").alias("__a_data_corte"),
        "data_vencimento",
        "contas_no_vencimento",
        "valor_medio",
    )
    cuts = silver_cutoffs.select(*L.SILVER_CUTOFF_COLUMNS)
    keys = [*CUTOFF_KEY, "data_corte"]
    joined = pair_join(cuts, lookup, keys, [f"__a_{c}" for c in keys], "left", **join_options)
    return joined.select(
        *CUTOFF_KEY,
        "data_corte",
        "status_corte",
        "tempo_atraso_dias",
        "data_vencimento",
        F.coalesce(F.col("contas_no_vencimento"), F.lit(0)).alias("contas_no_vencimento"),
        F.datediff("data_corte", "data_vencimento").alias("dias_apos_vencimento"),
        *(["valor_medio"] if with_amount else []),
    )


def avg_bill_by_status_attached(attached: DataFrame) -> DataFrame:
    """Mean bill per cutoff status, each cutoff counted once through its attached bill.

    ``attached`` is the output of ``cutoff_latest_prior_bill`` (with its
    ``valor_medio`` column): the mean amount of the bills due on the
    attached date.
    """
    return (
        attached.where(
            F.col("status_corte").isNotNull() & F.col("data_vencimento").isNotNull() & F.col("valor_medio").isNotNull()
        )
        .groupBy("status_corte")
        .agg(F.avg(F.col("valor_medio").cast("double")).alias("media_valor_conta"), F.count(F.lit(1)).alias("cortes"))
        .orderBy(F.col("media_valor_conta").desc(), "status_corte")
    )


def cutoff_rate_by_neighborhood(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """Share of billed customers per neighbourhood with at least one cutoff.

    Places are compared free of spaces.  Both sides are reduced to distinct
    (city, neighbourhood, name) first, so the join has one row per key.
    """
    billed = (
        silver_bills.where(F.col("nome_cliente").isNotNull() & F.col("cidade").isNotNull() & F.col("bairro").isNotNull())
        .select(remove_spaces("cidade").alias("cidade"), remove_spaces("bairro").alias("bairro"), "nome_cliente")
        .distinct()
    )
    cut = (
        silver_cutoffs.select(
            F.col("cidade_corte_derivada").alias("cidade"), F.col("bairro_corte_derivado").alias("bairro"), "nome_cliente"
        )
        .where(F.col("cidade").isNotNull() & F.col("bairro").isNotNull() & F.col("nome_cliente").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    return (
        billed.join(cut, ["cidade", "bairro", "nome_cliente"], "left")
        .groupBy("cidade", "bairro")
        .agg(F.count(F.lit(1)).alias("clientes"), F.count("__hit").alias("clientes_com_corte"))
        .withColumn("taxa", F.col("clientes_com_corte").cast("double") / F.col("clientes").cast("double"))
    )


# Equivalent SQL (DuckDB) over the raw tables; tests compare the plans with it.

TOP_CUSTOMERS_PER_CITY_SQL = f"""
WITH {L.SILVER_CTES_SQL},
totals AS (SELECT cidade, nome_cliente, bairro, sum(consumo_m3) AS consumo_total FROM silver_consumption
           WHERE cidade IS NOT NULL AND nome_cliente IS NOT NULL AND consumo_m3 IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY cidade ORDER BY consumo_total DESC, nome_cliente,
                                                  bairro NULLS LAST) AS INTEGER) AS posicao FROM totals)
SELECT cidade, posicao, nome_cliente, bairro, consumo_total FROM ranked WHERE posicao <= 5
"""

HEAVY_LATE_CUSTOMERS_SQL = f"""
WITH {L.GOLD_CTES_SQL}
SELECT nome_cliente, cidade, bairro, max(consumo_m3) AS maior_consumo, max(tempo_atraso_dias) AS maior_atraso
FROM gold WHERE nome_cliente IS NOT NULL AND consumo_m3 IS NOT NULL AND tempo_atraso_dias IS NOT NULL
GROUP BY ALL
ORDER BY maior_consumo DESC, maior_atraso DESC, nome_cliente NULLS LAST, cidade NULLS LAST, bairro NULLS LAST
LIMIT 10
"""

DAYS_LATE_HISTOGRAM_SQL = f"""
WITH {L.SILVER_CTES_SQL}
SELECT status_corte,
       CASE WHEN tempo_atraso_dias < 0 THEN 'negativo' WHEN tempo_atraso_dias < 30 THEN '0-29'
            WHEN tempo_atraso_dias < 60 THEN '30-59' WHEN tempo_atraso_dias < 90 THEN '60-89'
            WHEN tempo_atraso_dias < 120 THEN '90-119' WHEN tempo_atraso_dias < 180 THEN '120-179' ELSE '180+' END AS faixa,
       count(*) AS cortes
FROM silver_cutoffs WHERE status_corte IS NOT NULL AND tempo_atraso_dias IS NOT NULL GROUP BY ALL
"""

CONSUMPTION_LATENESS_CORRELATION_SQL = f"""
WITH {L.SILVER_CTES_SQL},
m AS (SELECT CAST(b.consumo_m3 AS DOUBLE) x, CAST(b.valor_conta AS DOUBLE) v, CAST(c.tempo_atraso_dias AS DOUBLE) d
      FROM silver_consumption b JOIN silver_cutoffs c ON b.nome_cliente = c.nome_cliente
       AND b.cidade = c.cidade_corte_derivada AND b.bairro = c.bairro_corte_derivado
      WHERE b.consumo_m3 IS NOT NULL AND b.valor_conta IS NOT NULL AND c.tempo_atraso_dias IS NOT NULL)
SELECT count(*) AS pares,
       CASE WHEN count(*) >= 2 THEN covar_pop(x, d) / nullif(stddev_pop(x) * stddev_pop(d), 0) END AS corr_consumo_atraso,
       CASE WHEN count(*) >= 2 THEN covar_pop(v, d) / nullif(stddev_pop(v) * stddev_pop(d), 0) END AS corr_conta_atraso,
       CASE WHEN count(*) >= 2 THEN covar_pop(x, v) / nullif(stddev_pop(x) * stddev_pop(v), 0) END AS corr_consumo_conta
FROM m
"""

# The exact decimal mean, rounded half up to 7 places, as an integer of 1e-7 units.
_MEAN7_SQL = (
    "sign(sum(CAST(consumo_m3 * 1000 AS HUGEINT))) * ((abs(sum(CAST(consumo_m3 * 1000 AS HUGEINT))) * 20000"
    " + count(consumo_m3)) // (2 * count(consumo_m3)))"
)

CUSTOMER_SEGMENTS_SQL = f"""
WITH {L.SILVER_CTES_SQL},
means AS (SELECT nome_cliente, cidade, bairro, {_MEAN7_SQL} AS m FROM silver_consumption
          WHERE nome_cliente IS NOT NULL GROUP BY ALL HAVING count(consumo_m3) > 0),
ranked AS (SELECT *, count(*) OVER (ORDER BY m RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r,
                  count(*) OVER () AS n FROM means),
cut AS (SELECT DISTINCT nome_cliente, cidade_corte_derivada, bairro_corte_derivado FROM silver_cutoffs)
SELECT r.nome_cliente, r.cidade, r.bairro, CAST(r.m AS DOUBLE) / 10000000 AS consumo_medio,
       CAST(ceil(4 * r.r / r.n) AS INTEGER) AS quartil_consumo, c.nome_cliente IS NOT NULL AS tem_corte
FROM ranked r LEFT JOIN cut c ON r.nome_cliente = c.nome_cliente AND r.cidade = c.cidade_corte_derivada
  AND r.bairro = c.bairro_corte_derivado
"""

REPEAT_CUTOFF_CUSTOMERS_SQL = f"""
WITH {L.SILVER_CTES_SQL},
d AS (SELECT DISTINCT nome_cliente, cidade_corte_derivada, bairro_corte_derivado, data_corte FROM silver_cutoffs
      WHERE nome_cliente IS NOT NULL AND data_corte IS NOT NULL AND status_corte = 'efetivado'),
g AS (SELECT *, date_diff('day', lag(data_corte) OVER (PARTITION BY nome_cliente, cidade_corte_derivada,
                 bairro_corte_derivado ORDER BY data_corte), data_corte) AS gap FROM d)
SELECT nome_cliente, cidade_corte_derivada, bairro_corte_derivado, count(*) AS cortes_efetivados,
       min(data_corte) AS primeiro_corte, max(data_corte) AS ultimo_corte, CAST(min(gap) AS INTEGER) AS menor_intervalo_dias
FROM g GROUP BY ALL HAVING count(*) >= 2 AND min(gap) <= 365
"""

CUTOFF_EPISODES_SQL = f"""
WITH {L.SILVER_CTES_SQL},
d AS (SELECT nome_cliente, cidade_corte_derivada, bairro_corte_derivado, data_corte, count(*) AS n FROM silver_cutoffs
      WHERE nome_cliente IS NOT NULL AND data_corte IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN date_diff('day', lag(data_corte) OVER w, data_corte) <= 60 THEN 0 ELSE 1 END AS start FROM d
      WINDOW w AS (PARTITION BY nome_cliente, cidade_corte_derivada, bairro_corte_derivado ORDER BY data_corte)),
e AS (SELECT *, sum(start) OVER (PARTITION BY nome_cliente, cidade_corte_derivada, bairro_corte_derivado ORDER BY data_corte
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episodio FROM s)
SELECT nome_cliente, cidade_corte_derivada, bairro_corte_derivado, CAST(episodio AS INTEGER) AS episodio,
       min(data_corte) AS inicio, max(data_corte) AS fim, sum(n) AS registros
FROM e GROUP BY ALL
"""

_ATTACHED_CTES_SQL = f"""
{L.SILVER_CTES_SQL},
due AS (SELECT nome_cliente, cidade, bairro, data_vencimento, count(*) AS contas_no_vencimento,
               avg(valor_conta) AS valor_medio
        FROM silver_consumption
        WHERE nome_cliente IS NOT NULL AND cidade IS NOT NULL AND bairro IS NOT NULL AND data_vencimento IS NOT NULL
        GROUP BY ALL),
attached AS (
  SELECT c.nome_cliente, c.cidade_corte_derivada, c.bairro_corte_derivado, c.data_corte, c.status_corte,
         c.tempo_atraso_dias, d.data_vencimento, coalesce(d.contas_no_vencimento, 0) AS contas_no_vencimento,
         CAST(date_diff('day', d.data_vencimento, c.data_corte) AS INTEGER) AS dias_apos_vencimento, d.valor_medio
  FROM silver_cutoffs c ASOF LEFT JOIN due d
    ON c.nome_cliente = d.nome_cliente AND c.cidade_corte_derivada = d.cidade
   AND c.bairro_corte_derivado = d.bairro AND c.data_corte >= d.data_vencimento)
"""

CUTOFF_LATEST_PRIOR_BILL_SQL = f"WITH {_ATTACHED_CTES_SQL} SELECT * EXCLUDE (valor_medio) FROM attached"

AVG_BILL_BY_STATUS_ATTACHED_SQL = f"""
WITH {_ATTACHED_CTES_SQL}
SELECT status_corte, avg(CAST(valor_medio AS DOUBLE)) AS media_valor_conta, count(*) AS cortes FROM attached
WHERE status_corte IS NOT NULL AND data_vencimento IS NOT NULL AND valor_medio IS NOT NULL
GROUP BY status_corte ORDER BY media_valor_conta DESC, status_corte
"""

CUTOFF_RATE_BY_NEIGHBORHOOD_SQL = f"""
WITH {L.SILVER_CTES_SQL},
billed AS (SELECT DISTINCT replace(cidade, ' ', '') AS cidade, replace(bairro, ' ', '') AS bairro, nome_cliente
           FROM silver_consumption WHERE nome_cliente IS NOT NULL AND cidade IS NOT NULL AND bairro IS NOT NULL),
cut AS (SELECT DISTINCT cidade_corte_derivada, bairro_corte_derivado, nome_cliente FROM silver_cutoffs)
SELECT b.cidade, b.bairro, count(*) AS clientes, count(c.nome_cliente) AS clientes_com_corte,
       count(c.nome_cliente) / count(*) AS taxa
FROM billed b LEFT JOIN cut c ON b.cidade = c.cidade_corte_derivada AND b.bairro = c.bairro_corte_derivado
 AND b.nome_cliente = c.nome_cliente
GROUP BY b.cidade, b.bairro
"""
