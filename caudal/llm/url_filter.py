"""Filter captured pages by URL lists as they stood when each page was fetched.

A list is a history: entries are added and removed at known times.  Each entry's
history becomes validity intervals, and every capture is compared with the
entries active at its own fetch time, so a later change of the list never
changes the verdict on an older capture.

An entry is a host (``example.com``, which covers its subdomains) or a host with
the beginning of a path of any depth (``example.com/ads``).  A URL thus has one
possible entry per domain level and path part, and an equality join on them finds
the listed ones.  Only DataFrame functions are used; a popular host is spread by
adaptive execution, which splits the captures of a skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(history: DataFrame) -> DataFrame:
    """When each entry was active: ``entry``, ``verdict``, ``since`` and ``until`` (null: still active).

    ``history`` has ``entry``, ``verdict`` (such as block or allow), ``action``
    (add or remove) and ``at``.  Of changes at one moment the removal counts.
    Rows with a null in one of these are left out; repeated rows change nothing.
    """
    changes = history.select(_entry(F.col("entry")).alias("entry"), "verdict", "action", "at").dropna()
    changes = changes.groupBy("entry", "verdict", "at").agg(F.max("action").alias("action"))
    following = Window.partitionBy("entry", "verdict").orderBy("at")
    return changes.withColumn("until", F.lead("at").over(following)).where("action = 'add'").select("entry", "verdict", F.col("at").alias("since"), "until")


def filter_urls(captures: DataFrame, history: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """The verdict on every capture: its id, URL and fetch time, ``matched_entry``, ``verdict`` and ``allowed``.

    The longest active entry decides; of equally long ones, an ``allow`` entry
    does.  Without an active entry, or with a null URL or fetch time, the first
    two are null and the capture is allowed.  Equal captures give one row.
    """
    key = ["capture_id", "capture_url", "captured_at"]
    captures = captures.select(F.col(id_col).alias(key[0]), F.col(url_col).alias(key[1]), F.col(time_col).alias(key[2]))
    tried = captures.withColumn("entry", F.explode_outer(possible_entries(F.col("capture_url"))))
    active = (F.col("captured_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("captured_at") < F.col("until")))
    listed = validity_intervals(history).withColumnRenamed("entry", "listed")
    met = tried.join(listed, (F.col("entry") == F.col("listed")) & active, "left")
    rank = F.when(F.col("listed").isNotNull(), F.struct(F.length("listed").alias("size"), (F.col("verdict") == "allow").alias("allows"), "listed", "verdict"))
    best = met.groupBy(*key).agg(F.max(rank).alias("best"))
    return best.select(
        F.col(key[0]).alias(id_col),
        F.col(key[1]).alias(url_col),
        F.col(key[2]).alias(time_col),
        F.col("best.listed").alias("matched_entry"),
        F.col("best.verdict").alias("verdict"),
        F.coalesce(F.col("best.verdict") != "block", F.lit(True)).alias("allowed"),
    )


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port, ``www.`` and trailing dot."""
    return F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:(?!\d))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|$)", 1)


def possible_entries(url: Column) -> Column:
    """All entries that would cover a URL: its host, the domains above it, and the host with leading path parts."""
    host = url_host(url)
    names = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    path = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:(?!\d))?(?://)?[^/?#]*/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    below = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.filter(F.array_distinct(F.concat(above, below)), lambda x: x.isNotNull() & (x != ""))


def _entry(entry: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(entry)), r"^(?:[a-z]+://)?(?:www\.)?|[/.]+$", "")
