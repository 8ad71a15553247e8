"""Many-to-many equi-joins that stay balanced when a few keys are huge.

Customer keys are weak (names, places), so a single key can hold a large
share of one feed, for example a condominium billed per unit under one name.
A plain sort-merge join sends every row of such a key, and all of its
``m x n`` output pairs, to a single task.  Adaptive execution can split a
skewed inner join, but not a full outer join, and never the output side.

``pair_join`` keeps the exact join semantics and spreads the work:

1. Rows with a NULL in any key can never match.  Their join cell is a hash
   of the row itself, so a mass of NULL keys spreads over all partitions
   instead of landing in one, and outer joins return them as unmatched.
2. Per-key row counts of both sides are computed with partial aggregation
   (skew-safe), and the heaviest keys above a threshold are kept: at most
   ``max_hot_keys`` of them, so the hot-key table has a proven size bound
   and is broadcast.  Keys beyond that bound take the ordinary shuffle path,
   which is still exact.
3. A hot key is cut into a grid of ``s1 x s2`` cells.  Each left row goes to
   one row band (hash of its values) and is copied to the ``s2`` cells of
   that band; each right row goes to one column band and is copied to the
   ``s1`` cells of it.  Every left-right pair meets in exactly one cell.
4. Copies that met nobody in their cell, though their key has partners
   elsewhere, are dropped, so outer joins report a row as unmatched only when
   its key has no partner at all.

The salt is a hash of the row's own values, so a recomputed task (after an
executor loss) sends every row to the same cell again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults sized for a large cluster: a task should see at most about this
# many rows of one key, or produce about this many pairs of one key.
SPLIT_ROWS = 200_000
SPLIT_PAIRS = 20_000_000
MAX_HOT_KEYS = 10_000

_LEFT_MARK, _RIGHT_MARK = "__pj_left", "__pj_right"
_CELL = "__pj_cell"


def _key_names(n: int) -> list[str]:
    return [f"__pj_k{i}" for i in range(n)]


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    split_rows: int = SPLIT_ROWS,
    split_pairs: int = SPLIT_PAIRS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Heavy keys and their grid sizes, at most ``max_hot_keys`` rows.

    ``left`` and ``right`` already carry the shared key columns ``keys``
    with no NULLs.  Output: keys, ``__pj_m`` and ``__pj_n`` (rows per side),
    ``__pj_s1`` and ``__pj_s2`` (grid rows and columns).
    """
    m, n = F.col("__pj_m"), F.col("__pj_n")
    # One aggregation over both sides: a single shuffle, combined map-side.
    tagged = left.select(*keys, F.lit(1).alias("__pj_l")).unionByName(right.select(*keys, F.lit(0).alias("__pj_l")))
    stats = tagged.groupBy(*keys).agg(
        F.sum("__pj_l").cast("long").alias("__pj_m"), F.sum(1 - F.col("__pj_l")).cast("long").alias("__pj_n")
    )
    pairs = m * n
    heavy = stats.where((m > split_rows) | (n > split_rows) | (pairs > split_pairs))
    top = heavy.orderBy(F.desc(pairs + m + n), *[F.asc(k) for k in keys]).limit(max_hot_keys)

    def ceil_div(a: Column, b: Column | int) -> Column:
        return F.ceil(a / b).cast("long")

    cells = F.greatest(F.lit(1), ceil_div(pairs, split_pairs))
    band1 = F.ceil(F.sqrt(cells * m / F.greatest(n, F.lit(1)))).cast("long")
    s1 = F.when(m == 0, 1).otherwise(
        F.least(m, F.greatest(F.lit(1), band1, ceil_div(m, split_rows)))
    )
    s2_raw = F.when(n == 0, 1).otherwise(
        F.least(n, F.greatest(F.lit(1), ceil_div(cells, s1), ceil_div(n, split_rows)))
    )
    return top.select(
        *keys,
        "__pj_m",
        "__pj_n",
        s1.cast("int").alias("__pj_s1"),
        s2_raw.cast("int").alias("__pj_s2"),
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
    *,
    split_rows: int = SPLIT_ROWS,
    split_pairs: int = SPLIT_PAIRS,
    max_hot_keys: int = MAX_HOT_KEYS,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``left_keys[i] == right_keys[i]``.

    ``how`` is ``inner``, ``left`` or ``full``.  NULL keys never match,
    unless ``null_safe`` is set: then NULL equals NULL, as in ``<=>``.
    The two sides must have disjoint column names; the output has every left
    column, then every right column, with NULLs on the missing side of an
    unmatched row.  Each matching pair appears once per pair of input rows,
    exactly as a plain join would give it.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("left_keys and right_keys must be non-empty and of equal length")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"column names on both sides: {sorted(clash)}")

    left_cols, right_cols = list(left.columns), list(right.columns)
    if null_safe:
        # Each key becomes (is NULL, value or ''), which is never NULL.
        keys = _key_names(2 * len(left_keys))

        def encode(names: Sequence[str]) -> list[Column]:
            out = []
            for i, c in enumerate(names):
                out.append(F.col(c).isNull().alias(keys[2 * i]))
                out.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(keys[2 * i + 1]))
            return out

        lk = left.select("*", *encode(left_keys))
        rk = right.select("*", *encode(right_keys))
    else:
        keys = _key_names(len(left_keys))
        lk = left.select("*", *[F.col(c).alias(k) for c, k in zip(left_keys, keys)])
        rk = right.select("*", *[F.col(c).alias(k) for c, k in zip(right_keys, keys)])
    complete = _all_not_null(keys)

    hot = F.broadcast(
        hot_keys(
            lk.where(complete).select(*keys),
            rk.where(complete).select(*keys),
            keys,
            split_rows=split_rows,
            split_pairs=split_pairs,
            max_hot_keys=max_hot_keys,
        )
    )

    s1, s2 = F.coalesce(F.col("__pj_s1"), F.lit(1)), F.coalesce(F.col("__pj_s2"), F.lit(1))

    def salted(side: DataFrame, cols: list[str], is_left: bool, mark: str) -> DataFrame:
        # Left rows take a row band and are copied across the column bands;
        # right rows take a column band and are copied across the row bands.
        own_band = F.pmod(F.xxhash64(*cols), s1 if is_left else s2)
        copies = s2 if is_left else s1
        band, copy = F.col("__pj_band"), F.col("__pj_copy")
        grid_cell = band * s2 + copy if is_left else copy * s2 + band
        # Rows with a NULL key can never match; their cell is a hash of the
        # row, so they spread over all partitions instead of meeting in one.
        cell = F.when(complete, grid_cell).otherwise(F.xxhash64(*cols))
        tag = "l" if is_left else "r"
        return (
            side.join(hot, keys, "left")
            .select(
                "*",
                own_band.cast("long").alias("__pj_band"),
                F.explode(F.sequence(F.lit(0), copies - 1)).alias("__pj_copy"),
            )
            .select(
                *cols,
                *keys,
                cell.alias(_CELL),
                F.col("__pj_m").alias(f"__pj_m_{tag}"),
                F.col("__pj_n").alias(f"__pj_n_{tag}"),
                F.lit(True).alias(mark),
            )
        )

    l_salted = salted(lk, left_cols, True, _LEFT_MARK)
    r_salted = salted(rk, right_cols, False, _RIGHT_MARK)

    joined = l_salted.join(r_salted, [*keys, _CELL], how)
    # Both sides read the same hot-key columns, so the two broadcasts of the
    # hot-key table are one plan and Spark computes it once.
    partners_right = F.coalesce(F.col("__pj_n_l"), F.col("__pj_n_r"), F.lit(0))
    partners_left = F.coalesce(F.col("__pj_m_l"), F.col("__pj_m_r"), F.lit(0))
    if how in ("left", "full"):
        # A left copy alone in its cell while its key has right rows elsewhere.
        joined = joined.where(F.col(_RIGHT_MARK).isNotNull() | (partners_right == 0))
    if how == "full":
        joined = joined.where(F.col(_LEFT_MARK).isNotNull() | (partners_left == 0))
    return joined.select(*left_cols, *right_cols)
