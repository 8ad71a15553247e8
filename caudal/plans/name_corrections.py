"""Suggest billed names for cutoff records whose customer name has a typing error.

A name is cut into three pieces.  Two edits leave one of them as it was, and move it by two letters
at most.  So names of one place are compared only where a piece of one stands near its place in
the other, and each billed name is listed just three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions import cleaning as C
from caudal.plans import layers as L

KEY = ["nome_cliente", "cidade", "bairro"]
MOST_EDITS = 2
PIECES = MOST_EDITS + 1


def _piece(name: Column, length: Column, number: int, shift: int = 0) -> Column:
    """Hash of the letters where a name of ``length`` has its piece ``number``, moved by ``shift``; NULL outside of the name."""
    start, end = (F.floor(length * i / PIECES).cast("int") for i in (number, number + 1))
    inside = (length >= 0) & (start + shift >= 0) & (end + shift <= F.length(name))
    return F.when(inside, F.xxhash64(length, F.lit(number), F.substring(name, start + shift + 1, end - start)))


def _pieces(name: Column) -> Column:
    return F.array(*[_piece(name, F.length(name), i) for i in range(PIECES)])


def _possible_pieces(name: Column) -> Column:
    """The pieces that a name within ``MOST_EDITS`` edits of this one can share with it."""
    moves = range(-MOST_EDITS, MOST_EDITS + 1)
    return F.array_distinct(F.array_compact(F.array(*[_piece(name, F.length(name) + more, i, shift) for more in moves for i in range(PIECES) for shift in moves])))


def customer_name_corrections(silver_bills: DataFrame, silver_cutoffs: DataFrame) -> DataFrame:
    """The nearest billed name of the same place for each cutoff customer that no bill has.

    Places are compared without spaces.  Returns the cutoff's key, ``sugestao`` (of equally near
    names the first), ``distancia`` in edits (1 or 2) and ``candidatos``, the number of names at that
    distance.  Customers without a name that near are left out.  These are suggestions: nothing is merged.
    """
    billed = silver_bills.select("nome_cliente", *[C.remove_spaces(c).alias(c) for c in KEY[1:]]).dropna().distinct()
    cut = silver_cutoffs.select(*[F.col(c).alias(k) for c, k in zip(L.CUTOFF_KEY, KEY, strict=True)]).dropna().distinct()
    unknown = cut.join(billed, KEY, "left_anti")
    nearby = billed.join(unknown.select("cidade", "bairro").distinct(), ["cidade", "bairro"], "left_semi").withColumnRenamed("nome_cliente", "sugestao")
    typed = unknown.select("*", F.explode(_possible_pieces(F.col("nome_cliente"))).alias("forma"))
    known = nearby.select("*", F.explode(_pieces(F.col("sugestao"))).alias("forma"))
    # Spark's size estimate leaves the pieces out: broadcasting them could fill the driver.
    pairs = typed.hint("merge").join(known, ["cidade", "bairro", "forma"])
    distance = F.levenshtein("nome_cliente", "sugestao", MOST_EDITS).alias("distancia")  # -1 if further apart
    near = pairs.select(*KEY, "sugestao", distance).where("distancia >= 0").distinct()
    by_distance = near.groupBy(*KEY, "distancia").agg(F.min("sugestao").alias("sugestao"), F.count(F.lit(1)).alias("candidatos"))
    nearest = by_distance.groupBy(*KEY).agg(F.min(F.struct("distancia", "sugestao", "candidatos")).alias("melhor"))
    return nearest.select(*KEY, "melhor.sugestao", "melhor.distancia", "melhor.candidatos")
