"""Checks of web captures against URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#@]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, category, at, listed) into intervals [since, until) in which a domain is listed.

    Each entry holds until the next one of its domain and category; of entries with one time, a removal
    counts. Entries with a null domain, category or time are left out; a null ``listed`` is a removal.
    """
    known = entries.where("domain is not null and category is not null and at is not null")
    known = known.groupBy(F.lower("domain").alias("domain"), "category", "at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    until = F.lead("at").over(Window.partitionBy("domain", "category").orderBy("at"))
    return known.withColumn("until", until).where("listed").select("domain", "category", F.col("at").alias("since"), "until")


def check_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``host`` and ``categories`` (sorted names of the lists that held the host or a domain above it when it was fetched).

    Each distinct host is looked up once and gets its domains' intervals; captures then pick the ones active
    at their own time, so a host with very many captures costs one look-up. A capture without a host
    or a time has no category. Every capture is returned once; columns that it has under the new names are replaced.
    """
    placed = captures.withColumn("host", host_of(F.col(url)))
    hosts = placed.select("host").where("host is not null").distinct()
    spans = hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain")).join(validity_intervals(entries), "domain")
    history = spans.groupBy("host").agg(F.collect_set(F.struct("category", "since", "until")).alias("history"))
    active = F.filter("listed.history", lambda x: (x["since"] <= F.col(f"capture.`{fetched}`")) & (x["until"].isNull() | (F.col(f"capture.`{fetched}`") < x["until"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda x: x["category"])))
    columns = [F.col(f"capture.`{c}`") for c in placed.columns if c != "categories"]
    joined = placed.alias("capture").join(history.alias("listed"), F.col("capture.host") == F.col("listed.host"), "left")
    return joined.select(*columns, F.coalesce(names, F.array().cast("array<string>")).alias("categories"))
