"""Give web-archive revisit records the content that they refer to.

A crawler that gets "304 Not Modified" stores a revisit without a body. Its content is
that of the latest earlier full response for the same canonical URL, if their validators
agree; the response's headers are updated by those of the revisit that a 304 may change.

The search is an as-of join in two levels, so that a URL with very many captures doesn't
meet in one task: within an hour each revisit looks back over its own URL and hour, and
revisits without a response there take the last one of an earlier hour from a table with
one row per URL and hour. Only ids and times take part; bodies join at the end by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.operators.joins import join_reduced
from tillroll.sources.sinks import storage_root

#: Headers of a 304 that describe its own message and never replace those of the stored response.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"]
#: Microseconds.
HOUR = 3_600_000_000


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port and fragment, with its host in lower case and without a trailing slash."""
    host = F.lower(F.regexp_extract(url, r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:www\d?\.)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\d?\.", ""), r":(80|443)$", ""), F.regexp_replace(rest, r"/+(?=$|\?)", ""))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then clash the first stays."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    value = lambda name: F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)[0]["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers with those that the revisit may update; null counts as none."""
    none = F.create_map().cast("map<string,string>")
    stored, fresh = (F.coalesce(lower_names(h), none) for h in (stored, fresh))
    update = F.map_filter(fresh, lambda name, _: ~name.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(update), name)), update)


def _latest_earlier(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """record_id of each revisit with refers_to, the latest response with its key at an earlier time."""
    # At one time revisits sort first, so they don't see its responses; of several responses the largest id counts.
    events = revisits.select("key", "at", "record_id", F.lit(0).alias("full")).unionByName(
        responses.select("key", "at", "record_id", F.lit(1).alias("full"))
    ).withColumn("hour", F.floor(F.col("at") / HOUR))
    earlier = W.partitionBy("key", "hour").orderBy("at", "full", "record_id").rowsBetween(W.unboundedPreceding, 0)
    own_hour = events.withColumn("refers_to", F.last(F.when(F.col("full") == 1, F.col("record_id")), ignorenulls=True).over(earlier)).where("full = 0")
    own_hour = own_hour.select("key", "hour", "record_id", "refers_to").checkpoint()
    hours = events.groupBy("key", "hour").agg(F.max(F.when(F.col("full") == 1, F.struct("at", "record_id"))).alias("latest"))
    before = W.partitionBy("key").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    carried = hours.select("key", "hour", F.last("latest.record_id", ignorenulls=True).over(before).alias("carried")).where("carried is not null").checkpoint()
    return own_hour.join(carried, ["key", "hour"], "left").select("record_id", F.coalesce("refers_to", "carried").alias("refers_to"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every revisit of captures.

    ``captures`` has record_id (unique), url, fetched_at (timestamp), kind (``response`` or ``revisit``), etag,
    last_modified (text), headers (map of text) and body. Returns one row per revisit: record_id, url,
    refers_to, outcome, headers and body. Outcomes:

    * ``resolved``: validators agree; headers are merged and the body is the response's. The entity tag
      decides if both have one, else the modification date if both have one; without either there is
      nothing to contradict.
    * ``changed``: validators differ, so the body isn't the one that the server meant; body is null.
    * ``missing``: no earlier response, or the revisit has no url or time; refers_to and body are null.

    Responses without url or time are never referred to. Exact repeats of a revisit stay, and repeats of a
    response count once.
    """
    storage_root(captures.sparkSession)
    known = captures.select(
        "record_id", "url", "kind", "etag", "last_modified", "headers", "body",
        canonical_url(F.col("url")).alias("key"), F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"),
    )
    revisits = known.where("kind = 'revisit'")
    responses = known.where("kind = 'response'").withColumn("wanted", F.concat(F.lit("response "), "record_id")).dropDuplicates(["wanted"])
    placed = "key is not null and at is not null and record_id is not null"
    references = _latest_earlier(revisits.where(placed).dropDuplicates(["record_id"]), known.where("kind = 'response'").where(placed).select("key", "at", "record_id"))
    asked = revisits.select("record_id", "url", "etag", "last_modified", "headers").join(references, "record_id", "left")
    # Revisits without a response match nothing; keys of their own keep them from meeting in one task.
    nothing = F.concat(F.lit("none "), F.xxhash64("record_id", "url"))
    asked = asked.withColumn("wanted", F.coalesce(F.concat(F.lit("response "), "refers_to"), nothing))
    full = responses.select(
        "wanted", F.col("etag").alias("full_etag"), F.col("last_modified").alias("full_modified"),
        F.col("headers").alias("full_headers"), "body",
    )
    tags = F.regexp_replace("etag", "^W/", "") == F.regexp_replace("full_etag", "^W/", "")
    agree = F.coalesce(tags, F.col("last_modified") == F.col("full_modified"), F.lit(True))
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    # A page asked for again and again gives one response very many revisits, which have to be spread over tasks.
    return join_reduced(asked, full, ["wanted"], "left").withColumn("outcome", outcome).select(
        "record_id", "url", "refers_to", "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("full_headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"),
    )
