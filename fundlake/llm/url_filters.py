"""URL filter lists applied as they stood when each page was fetched.

Dated list entries become validity intervals per pattern. Every capture is then joined
with the patterns that cover its URL, and only intervals that hold its fetch time count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[^:/?#]+://[^/?#]*(/[^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turns ``entries(list, pattern, listed, day)`` into ``list, pattern, since, until``.

    An entry says that from ``day`` on a pattern is on a list, or no longer is. Of
    several entries for one day, one that lists wins. ``until`` is the first day on which
    the interval no longer holds, null while it is open. Entries with a null are passed
    over. A pattern has at most one state a day, so its history stays short.
    """
    days = entries.dropna(subset=["list", "pattern", "listed", "day"]).groupBy("list", F.lower("pattern").alias("pattern"), "day").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("list", "pattern").orderBy("day")
    return days.withColumn("until", F.lead("day").over(later)).where("listed").select("list", "pattern", F.col("day").alias("since"), "until")


def covering_patterns(url: str) -> Column:
    """Patterns that cover a URL: its host, each parent domain, and the host with each leading path."""
    labels = F.split(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), r"\.")
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda x: x != "")
    join = lambda parts, mark, first, n: F.array_join(F.slice(parts, first, n), mark)
    domains = F.transform(labels, lambda _, i: join(labels, ".", i + 1, F.size(labels)))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", domains[0], join(steps, "/", F.lit(1), i + 1)))
    return F.when(domains[0] != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Tells for each capture which lists its URL was on when it was fetched.

    Returns ``page_id, url, fetched_at, blocked, lists`` for each distinct row of
    ``captures(page_id, url, fetched_at)``; ``lists`` is sorted and empty where nothing
    matched. A pattern is a domain, which covers its subdomains, or a host with a leading
    path. Case does not matter. Null or relative URLs and null times match nothing.
    Other columns are ignored.
    """
    key = ["page_id", "url", "fetched_at"]
    captures = captures.select(*key).distinct()
    history = validity_intervals(entries).groupBy("pattern").agg(F.collect_list(F.struct("list", "since", "until")).alias("history"))
    covered = captures.where("fetched_at is not null").select(*key, F.explode(covering_patterns("url")).alias("pattern"))
    day = F.to_date("fetched_at")
    active = F.filter("history", lambda x: (x["since"] <= day) & (x["until"].isNull() | (day < x["until"])))
    hits = covered.join(history, "pattern").select(*key, F.explode(F.transform(active, lambda x: x["list"])).alias("list"))
    found = hits.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.sort_array(F.collect_set("list")).alias("lists"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return captures.join(found, same, "left").select(*key, (F.size(lists) > 0).alias("blocked"), lists.alias("lists"))
