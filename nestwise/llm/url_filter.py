"""Filters captured pages by a dated list of hosts, as it stood when each page was fetched.

List entries are dated: at ``listed_at`` the list says ``action`` ("block" or
"allow") about ``host``, until its next entry for the same host.  So every entry
holds for an interval, and a capture is judged by the entries active at its fetch
time, for its host and every parent domain; the longest listed name decides.

Intervals are cut at the borders of ``period`` days and joined to captures by
name and period.  So a long history of one host is spread over many keys, and a
capture meets only the few entries of its own period.

Defined results: a capture without a time, url or host, or without an active
entry, is kept; of several entries for a host at the same time, "block" wins;
repeated rows are judged alike; an empty list keeps every capture; list entries
with nulls are ignored; other columns of the captures are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestwise.llm.common import free_name

DAY = 86_400


def host(url: Column) -> Column:
    """The lower-case host of an http address, without user, port and closing dot; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def parent_domains(name: Column) -> Column:
    """The host itself and every domain above it, longest first."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda n: F.array_join(F.slice(parts, n, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """host, action and the times (microseconds) from and until which each entry holds; the last one has no end."""
    known = (entries.select(F.lower("host").alias("listed_host"), "action",
                            F.unix_micros(F.col("listed_at").cast("timestamp")).alias("valid_from"))
             .where("listed_host is not null and valid_from is not null and action in ('block', 'allow')")
             .groupBy("listed_host", "valid_from").agg(F.max("action").alias("action")))
    later = F.lead("valid_from").over(Window.partitionBy("listed_host").orderBy("valid_from"))
    return known.withColumn("valid_until", later)


def judge_captures(captures: DataFrame, entries: DataFrame, period: int = 30) -> DataFrame:
    """All rows of ``captures`` (url, fetched_at, ...) with ``listed_host``, ``listed_at`` and ``blocked`` added.

    The three names get a number if ``captures`` has such columns.
    """
    number = lambda micros: F.floor(micros / F.lit(period * DAY * 1e6))
    time = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    first, last = (F.lit(t).cast("long") for t in captures.agg(F.min(time), F.max(time)).first())
    start, end = F.greatest("valid_from", first), F.least("valid_until", last)
    held = (validity_intervals(entries).where((F.col("valid_from") <= last) & (start <= end))
            .withColumn("period", F.explode(F.sequence(number(start), number(end)))))

    asked = captures.select(host(F.col("url")).alias("host"), time.alias("at")).dropna().distinct()
    asked = asked.select("host", "at", number(F.col("at")).alias("period"), F.explode(parent_domains(F.col("host"))).alias("listed_host"))
    active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("at") < F.col("valid_until")))
    judged = (asked.join(held, ["listed_host", "period"]).where(active).groupBy("host", "at")
              .agg(F.max_by(F.struct("listed_host", "valid_from", "action"), F.length("listed_host")).alias("entry")))

    own = [free_name(captures, n) for n in ("own_host", "own_time", "judged_host", "judged_time", "entry")]
    judged = judged.toDF(own[2], own[3], own[4])
    named = {"listed_host": F.col(f"{own[4]}.listed_host"),
             "listed_at": F.timestamp_micros(F.col(f"{own[4]}.valid_from")),
             "blocked": F.coalesce(F.col(f"{own[4]}.action") == "block", F.lit(False))}
    return (captures.withColumns({own[0]: host(F.col("url")), own[1]: time})
            .join(judged, (F.col(own[0]) == F.col(own[2])) & (F.col(own[1]) == F.col(own[3])), "left")
            .select(*[F.col(f"`{c}`") for c in captures.columns],
                    *[c.alias(free_name(captures, name)) for name, c in named.items()]))
