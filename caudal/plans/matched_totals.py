"""Reports over bill-cutoff pairs, computed without building a pair.

With ``m`` bills and ``n`` cutoffs of one customer, the joined table holds
``m x n`` rows: every bill counts ``n`` times and every cutoff ``m`` times.
Counts, sums and means over those rows therefore need only one row per customer
from each side.  Each feed is reduced by customer (and by the report's own
group) before anything is joined, so a customer with a large share of all rows
is summed up where its rows are read, and the scans read only the columns that
a report uses.

The results equal those of ``caudal.plans.reports`` over Gold and of
``caudal.plans.explore`` over the name-only join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.plans import explore as X
from caudal.plans import layers as L
from caudal.plans import reports as R

_KEY = ["__nome", "__cidade", "__bairro"]
_CUT_COLUMNS = ("tempo_atraso_conta", "data_corte", "status_corte", "localidade")


def _bill_key(symmetric: bool = False) -> list[Column]:
    places = [C.remove_spaces(c) if symmetric else F.col(c) for c in L.BILL_KEY[1:]]
    return [c.alias(k) for c, k in zip([F.col(L.BILL_KEY[0]), *places], _KEY)]


def _cutoff_key() -> list[Column]:
    return [F.col(c).alias(k) for c, k in zip(L.CUTOFF_KEY, _KEY)]


def _rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _weighted_mean(total: str, count: str, weight: Column, scale: int) -> Column:
    """Exact mean of decimals with ``scale`` places, whose per-customer sums count ``weight`` times."""
    whole = F.sum(F.col(total) * weight.cast("decimal(18,0)")).cast(f"decimal(28,{scale})")
    return F.try_divide(whole, F.sum(F.col(count) * weight).cast("decimal(18,0)")).cast(f"decimal(22,{scale + 4})")


def _best_per_key(rows: DataFrame, key: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every key.

    In a list of ``k`` pairs that looks at bills and cutoffs in turn, a row behind ``k`` better ones
    of its key and feed has no place: each of its pairs is behind ``k`` others.
    """
    return rows.withColumn("__place", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("__place") <= k).drop("__place")


def top_late_heavy_consumers(bills: DataFrame, cutoffs: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The ``k`` Gold rows with the highest consumption, then longest lateness, from ``k`` rows per key and feed."""
    heavy = bills.where(F.col("consumo_m3").isNotNull()).select(*_bill_key(), "consumo_m3")
    late = cutoffs.where(F.col("tempo_atraso_dias").isNotNull()).select(*_cutoff_key(), "tempo_atraso_dias", "status_corte")
    heavy = _best_per_key(heavy.dropna(subset=_KEY), _KEY, [F.desc("consumo_m3")], k)
    late = _best_per_key(late.dropna(subset=_KEY), _KEY, [F.desc("tempo_atraso_dias"), F.asc_nulls_last("status_corte")], k)
    return R.top_late_heavy_consumers(heavy.join(late, _KEY).withColumnsRenamed(dict(zip(_KEY, L.BILL_KEY))), k)


def avg_consumption_by_neighborhood(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Mean consumption per neighbourhood over Gold, highest first.

    Neighbourhoods known only from cutoffs are listed with a NULL mean.
    """
    used = bills.groupBy(*_bill_key()).agg(F.sum("consumo_m3").alias("__s"), F.count("consumo_m3").alias("__c"))
    cuts = cutoffs.groupBy(*_cutoff_key()).agg(_rows("__n"))
    return (
        used.join(cuts, _KEY, "full")
        .where(F.col("__bairro").isNotNull())
        .groupBy(F.col("__bairro").alias("bairro"))
        .agg(_weighted_mean("__s", "__c", F.coalesce("__n", F.lit(1)), 3).alias("media_consumo_m3"))
        .orderBy(F.col("media_consumo_m3").desc_nulls_last(), F.col("bairro"))
    )


def avg_bill_by_cutoff_status(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Mean bill and row count per cutoff status over Gold, by mean descending."""
    billed = (
        bills.where(F.col("valor_conta").isNotNull())
        .groupBy(*_bill_key())
        .agg(F.sum("valor_conta").alias("__s"), _rows("__c"))
    )
    cuts = cutoffs.where(F.col("status_corte").isNotNull()).groupBy(*_cutoff_key(), "status_corte").agg(_rows("__n"))
    return (
        billed.join(cuts, _KEY)
        .groupBy("status_corte")
        .agg(
            _weighted_mean("__s", "__c", F.col("__n"), 2).alias("media_valor_conta"),
            F.sum(F.col("__c") * F.col("__n")).alias("quantidade_registros"),
        )
        .orderBy(F.col("media_valor_conta").desc(), F.col("status_corte"))
    )


def _mean_percent(bills: DataFrame, cuts: DataFrame, key: list[str]) -> DataFrame:
    joined = bills.join(cuts, key, "left")
    weight = F.coalesce("__n", F.lit(1))
    mean = F.try_divide(F.sum(F.col("__s") * weight), F.sum(F.col("__c") * weight))
    return joined.agg(mean.alias("media_percentual_imposto"))


def avg_tax_percent(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Mean over Gold rows of the tax as a percentage of the bill."""
    pct = C.safe_percent("valor_imposto", "valor_conta")
    taxed = bills.where(pct.isNotNull()).groupBy(*_bill_key()).agg(F.sum(pct).alias("__s"), _rows("__c"))
    return _mean_percent(taxed, cutoffs.groupBy(*_cutoff_key()).agg(_rows("__n")), _KEY)


def cutoffs_by_region(bills: DataFrame, cutoffs: DataFrame, symmetric: bool = False) -> DataFrame:
    """Gold rows with a cutoff date per bill region, most first."""
    billed = bills.where(F.col("regiao").isNotNull()).groupBy(*_bill_key(symmetric), "regiao").agg(_rows("__m"))
    cuts = cutoffs.where(F.col("data_corte").isNotNull()).groupBy(*_cutoff_key()).agg(_rows("__n"))
    return (
        billed.join(cuts, _KEY)
        .groupBy("regiao")
        .agg(F.sum(F.col("__m") * F.col("__n")).alias("numero_de_cortes"))
        .orderBy(F.col("numero_de_cortes").desc(), F.col("regiao"))
    )


def heavy_late_customers(bills: DataFrame, cutoffs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers with a cutoff by largest consumption, then longest lateness."""
    used = bills.groupBy(*_bill_key()).agg(F.max("consumo_m3").alias("maior_consumo")).where("maior_consumo IS NOT NULL")
    late = cutoffs.groupBy(*_cutoff_key()).agg(F.max("tempo_atraso_dias").alias("maior_atraso")).where("maior_atraso IS NOT NULL")
    return (
        used.join(late, _KEY)
        .select(*[F.col(k_).alias(c) for k_, c in zip(_KEY, L.BILL_KEY)], "maior_consumo", "maior_atraso")
        .orderBy(F.col("maior_consumo").desc(), F.col("maior_atraso").desc(), *L.BILL_KEY)
        .limit(k)
    )


def consumption_lateness_correlation(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Pearson correlations of consumption, bill and days late over matched pairs.

    Built from per-customer sums and sums of products.  NULL when fewer than
    two pairs qualify or a variable is constant.
    """
    x, y, z = F.col("consumo_m3").cast("double"), F.col("valor_conta").cast("double"), F.col("tempo_atraso_dias").cast("double")
    # Sums of squares lose digits far from zero, so all values are taken from about their mean on.
    centres = (*bills.agg(F.avg(x), F.avg(y)).first(), *cutoffs.agg(F.avg(z)).first())
    x, y, z = (value - F.lit(float(round(centre or 0))) for value, centre in zip((x, y, z), centres, strict=True))
    billed = (
        bills.where(x.isNotNull() & y.isNotNull())
        .groupBy(*_bill_key())
        .agg(
            _rows("m"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"),
            F.sum(x * y).alias("xy"), F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
        )
    )
    late = (
        cutoffs.where(z.isNotNull())
        .groupBy(*_cutoff_key())
        .agg(_rows("n"), F.sum(z).alias("z"), F.sum(z * z).alias("zz"), F.min(z).alias("z0"), F.max(z).alias("z1"))
    )

    def total(expression: str) -> Column:
        return F.sum(F.expr(expression))

    sums = billed.join(late, _KEY).agg(
        F.coalesce(total("m * n"), F.lit(0)).alias("pares"),
        *[total(f"{v} * n").alias(v) for v in ("x", "y", "xx", "yy", "xy")],
        *[total(f"m * {v}").alias(v) for v in ("z", "zz")],
        total("x * z").alias("xz"),
        total("y * z").alias("yz"),
        *[(F.max(f"{v}1") > F.min(f"{v}0")).alias(f"{v}_varies") for v in ("x", "y", "z")],
    )

    def pearson(a: str, b: str) -> Column:
        n = F.col("pares")
        product = n * F.col(a + b) - F.col(a) * F.col(b)
        spread = F.sqrt(n * F.col(a + a) - F.col(a) * F.col(a)) * F.sqrt(n * F.col(b + b) - F.col(b) * F.col(b))
        return F.when((n >= 2) & F.col(f"{a}_varies") & F.col(f"{b}_varies"), F.try_divide(product, spread))

    return sums.select(
        "pares",
        pearson("x", "z").alias("corr_consumo_atraso"),
        pearson("y", "z").alias("corr_conta_atraso"),
        pearson("x", "y").alias("corr_consumo_conta"),
    )


def customer_keys(bills: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The customer keys that Gold holds, with the regions of their bills; repeats stay."""
    cut_keys = cutoffs.select(*[F.col(c).alias(b) for c, b in zip(L.CUTOFF_KEY, L.BILL_KEY)], F.lit(None).cast("string").alias("regiao"))
    return bills.select(*L.BILL_KEY, "regiao").unionByName(cut_keys)


# The exploratory reports, whose customers are upper-cased names alone.


def _upper_name() -> Column:
    return C.normalize_upper("nome_cliente").alias("__nome")


def _cutoffs_by_name(cutoff_feed: DataFrame) -> DataFrame:
    return cutoff_feed.groupBy(_upper_name()).agg(_rows("__n"))


def explore_top_consumers(consumption_feed: DataFrame, cutoff_feed: DataFrame, k: int = R.TOP_K) -> DataFrame:
    """The top rows of the name-only join by consumption, then days late, from ``k`` rows per name and feed."""
    bills, cutoffs = X.explore_bills(consumption_feed), X.explore_cutoffs(cutoff_feed)
    others = [F.asc_nulls_last(c) for c in bills.columns if c != "consumo_m3"]
    bills = _best_per_key(bills, ["nome_cliente"], [F.desc_nulls_last("consumo_m3"), *others], k)
    late, *others = _CUT_COLUMNS
    cutoffs = _best_per_key(cutoffs, ["c__nome_cliente"], [F.desc_nulls_last(late), *[F.asc_nulls_last(c) for c in others]], k)
    return X.explore_top_consumers(bills.join(cutoffs, F.col("nome_cliente") == F.col("c__nome_cliente"), "left"), k)


def explore_avg_consumption_by_neighborhood(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Mean consumption per raw neighbourhood spelling over the name-only join."""
    consumption = C.parse_double("consumo_m3_str")
    used = consumption_feed.groupBy(_upper_name(), "bairro").agg(F.sum(consumption).alias("__s"), F.count(consumption).alias("__c"))
    weight = F.coalesce("__n", F.lit(1))
    return (
        used.join(_cutoffs_by_name(cutoff_feed), "__nome", "left")
        .groupBy("bairro")
        .agg(F.try_divide(F.sum(F.col("__s") * weight), F.sum(F.col("__c") * weight)).alias("media_consumo"))
        .orderBy(F.col("media_consumo").desc_nulls_last(), F.col("bairro").asc_nulls_last())
    )


def explore_avg_bill_carried_out(consumption_feed: DataFrame, cutoff_feed: DataFrame, status: str = X.CARRIED_OUT) -> DataFrame:
    """Mean bill over the name-only join's rows whose raw status is exactly ``status``."""
    amount = C.parse_double("valor_conta_str")
    billed = consumption_feed.groupBy(_upper_name()).agg(F.sum(amount).alias("__s"), F.count(amount).alias("__c"))
    cuts = _cutoffs_by_name(cutoff_feed.where(F.col("status_corte") == F.lit(status)))
    mean = F.try_divide(F.sum(F.col("__s") * F.col("__n")), F.sum(F.col("__c") * F.col("__n")))
    return billed.join(cuts, "__nome").agg(mean.alias("media_valor_conta"))


def explore_avg_tax_percent(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Mean over the name-only join of the tax as a percentage of the bill."""
    pct = C.safe_percent(C.parse_double("valor_imposto_str"), C.parse_double("valor_conta_str"))
    taxed = consumption_feed.groupBy(_upper_name()).agg(F.sum(pct).alias("__s"), F.count(pct).alias("__c"))
    return _mean_percent(taxed, _cutoffs_by_name(cutoff_feed), ["__nome"])


def explore_rows_by_region(consumption_feed: DataFrame, cutoff_feed: DataFrame) -> DataFrame:
    """Rows of the name-only join per raw region spelling, most first."""
    billed = consumption_feed.groupBy(_upper_name(), "regiao").agg(_rows("__m"))
    return (
        billed.join(_cutoffs_by_name(cutoff_feed), "__nome", "left")
        .groupBy("regiao")
        .agg(F.sum(F.col("__m") * F.coalesce("__n", F.lit(1))).alias("count"))
        .orderBy(F.col("count").desc(), F.col("regiao").asc_nulls_last())
    )
