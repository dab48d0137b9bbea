"""Resolve not-modified revisits of a web archive to the responses they confirm.

When a crawler asks for a page again and the server answers "304 Not Modified",
the archive holds a revisit record without a body. Each one is joined as of its
own time to the latest earlier full response of the same canonical URL. If the
validators agree, the revisit gets that response's body and its headers, updated
by those that a 304 answer may change.

A URL's captures need not meet in one task. Captures are laid out by URL and
time and cut into even parts. Each part looks up its own responses; what earlier
parts of a URL end with is one row per URL and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

# Headers that describe the stored body. A 304 answer leaves them as they are.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "trailer", "transfer-encoding",
                "connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One form for the URLs that lead to the same page.

    Scheme, ``www.``, default ports, fragments and final slashes go; host names
    become lower-case. Paths and queries keep their case.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i:https?)://(?i:www\\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), "/+(\\?|$)", "$1")
    return F.concat(host, rest)


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name. Of names that differ in case only, the last stays."""
    entries = F.map_entries(headers)
    named = F.transform(entries, lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value")))
    return F.aggregate(named, F.create_map().cast("map<string,string>"), lambda found, e: F.map_concat(
        F.map_filter(found, lambda k, _: k != e.key), F.create_map(e.key, e.value)))


def merged_headers(stored_headers: Column, new: Column) -> Column:
    """The stored response's headers, updated by those that a 304 answer may change."""
    allowed = F.map_filter(new, lambda k, _: ~k.isin(BODY_HEADERS))
    kept = F.map_filter(stored_headers, lambda k, _: ~F.array_contains(F.map_keys(allowed), k))
    return F.map_concat(kept, allowed)


def _agree(revisit: Column, response: Column) -> Column:
    """Do the validators confirm the response?

    The strongest validator that both sides have decides: payload digest, ETag
    (weak or strong), then Last-Modified. Without any in common, nothing is confirmed.
    """
    def tag(side: Column) -> Column:
        return F.regexp_replace(side["headers"]["etag"], "^W/", "")

    modified = (revisit["headers"]["last-modified"], response["headers"]["last-modified"])
    return F.coalesce(revisit["digest"] == response["digest"], tag(revisit) == tag(response),
                      modified[0] == modified[1], F.lit(False))


def resolve_revisits(captures: DataFrame, parts: int | None = None) -> DataFrame:
    """Every revisit with the response it confirms.

    ``captures`` has record_id (unique), url, captured_at, status, headers
    (map<string,string>) and digest (of the body; may be null). Status 304 marks a
    revisit and 200 a full response; other captures are ignored, and so are other
    columns. "Earlier" means an earlier captured_at; of responses at the same time
    the one with the largest record_id counts.

    Returns record_id, url (canonical), captured_at, outcome, response_id (whose
    body is meant), response_at and headers (merged). The outcome is ``resolved``,
    ``changed`` if the validators do not confirm the latest response, or
    ``missing`` without an earlier response. Only resolved rows have the last
    three. A revisit without a URL or time is missing.
    """
    spark = captures.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = captures.filter("status IN (200, 304)").select(
        canonical_url(F.col("url")).alias("url"), "captured_at", (F.col("status") == 200).alias("full"), "record_id",
        "digest", lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    timed = rows.filter("url IS NOT NULL AND captured_at IS NOT NULL")
    # At the same time revisits come first, so that what precedes them is earlier.
    order = ["captured_at", "full", "record_id"]
    laid = stored(timed.repartitionByRange(parts, "url", *order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full"), F.struct("record_id", "captured_at", "digest", "headers"))
    here = Window.partitionBy("url", "part")
    near = laid.withColumn("near", F.last(response, ignorenulls=True).over(here.orderBy(*order))).filter("NOT full")
    # What each part ends with, and what the parts before it ended with.
    ends = laid.groupBy("url", "part").agg(
        F.max_by(response, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("end"))
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    far = ends.select("url", "part", F.last("end", ignorenulls=True).over(earlier).alias("far"))

    joined = near.join(far, ["url", "part"]).withColumn("response", F.coalesce("near", "far"))
    agreed = _agree(F.struct("headers", "digest"), F.col("response"))
    outcome = F.when(F.col("response").isNull(), "missing").when(agreed, "resolved").otherwise("changed")
    found = F.when(F.col("outcome") == "resolved", F.col("response"))
    resolved = joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", found.record_id.alias("response_id"),
        found.captured_at.alias("response_at"), merged_headers(found.headers, F.col("headers")).alias("headers"))
    unplaced = rows.filter("NOT full AND (url IS NULL OR captured_at IS NULL)")
    return resolved.unionByName(
        unplaced.select("record_id", "url", "captured_at", F.lit("missing").alias("outcome")), allowMissingColumns=True)
