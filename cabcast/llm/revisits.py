"""Full records for web captures that the server answered with "not modified"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm import urls
from cabcast.llm.tables import FILE, ROW, in_order, placed, with_latest

# Headers that a 304 answer may send to update the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def _weak(tag: Column) -> Column:
    """Entity tags compare without the mark of a weak one."""
    return F.regexp_replace(tag, "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record from the latest earlier full response of the same canonical URL.

    `records` has record_id, kind (response or revisit), url, fetched_at, status, headers (map
    with names in any case; of names that differ in case only, the last in the order of their characters counts) and payload; other columns are ignored. A full response has status
    200 and a payload. A revisit is resolved if its ETag, or without one its Last-Modified, equals
    the response's; one that sends neither is taken at its word. It gets the response's payload,
    status and headers, updated by the permitted ones of its own.

    Returns one row per revisit: record_id, url, fetched_at, refers_to (the response's
    record_id), outcome (resolved, changed, or missing without an earlier response), status,
    headers and payload, the last three null unless resolved. Responses of the same moment are
    not earlier; of several at one earlier moment the largest record_id is taken. A revisit
    without url or time is missing its response.
    """
    given = F.array_sort(F.map_entries("headers"))
    names = F.array_distinct(F.transform(given, lambda e: F.lower(e["key"])))
    lower = F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(F.filter(given, lambda e: F.lower(e["key"]) == name), -1)["value"]))
    rows = placed(records.select("record_id", "kind", "url", "fetched_at", "status", lower.alias("headers"), "payload"), "captures")
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("payload").isNotNull()
    events = rows.where((F.col("kind") == "revisit") | full).where("url is not null and fetched_at is not null").select(
        urls.canonical(F.col("url")).alias("page"), "fetched_at", (F.col("kind") == "response").alias("is_full"), "record_id",
        F.col("headers")["etag"].alias("tag"), F.col("headers")["last-modified"].alias("changed_at"),
        F.struct(FILE, ROW).alias("place"))
    response = F.struct("page", "tag", "changed_at", "place", "record_id")
    matched = with_latest(in_order(events, ["page", "fetched_at", "is_full", "record_id"], "capture-sweep"),
                          F.when(F.col("is_full"), response), "latest").where("not is_full and latest.page = page")
    same = F.coalesce(_weak(F.col("tag")) == _weak(F.col("latest.tag")), F.col("changed_at") == F.col("latest.changed_at"),
                      F.col("tag").isNull() & F.col("changed_at").isNull())
    matched = matched.select("place", F.col("latest.record_id").alias("refers_to"), same.alias("same"),
                             F.when(same, F.col("latest.place")).alias("source"))

    stored = rows.select(F.struct(FILE, ROW).alias("source"), F.col("status").alias("old_status"),
                         F.col("headers").alias("old"), F.col("payload").alias("old_payload"))
    sources = matched.where("source is not null").select("source").distinct()
    revisits = rows.where("kind = 'revisit'").select(F.struct(FILE, ROW).alias("place"), "record_id", "url", "fetched_at", "headers")
    joined = revisits.join(matched, "place", "left").join(stored.join(sources, "source", "left_semi"), "source", "left")
    new = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(new), name))
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(F.col("same"), "resolved").otherwise("changed")
    return joined.select("record_id", "url", "fetched_at", "refers_to", outcome.alias("outcome"), F.col("old_status").alias("status"),
                         F.map_concat(kept, new).alias("headers"), F.col("old_payload").alias("payload"))
