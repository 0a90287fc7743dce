"""Allow and block rules for URLs, matched by one sorted sweep over nested intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm import urls
from cabcast.llm.tables import in_order, with_latest


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels and path as one string, so that a rule covers just what starts with its own."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict.

    `pages` has page_id and url; `rules` has host, path and verdict (allow or block). A rule fits
    its host and all subdomains where the URL's path starts with the rule's. In order of their
    reversed-host keys, each rule opens an interval, nested in those of its prefixes. A URL enters
    the order once for each domain above it, and the last rule opened before it carries the stack
    of rules still open there.

    Returns one row per input row: page_id, host, path, rule (null if none fits) and verdict
    (then `default`). Null URLs and those without `://` have an empty host and path and fit no
    rule. Of equal rules block wins; of rules of equal length the one with the longer host.
    """
    judged = pages.select("page_id", urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    rules = (rules.where("host <> '' and path is not null and verdict is not null")
             .withColumn("key", _key(_labels(F.col("host")), F.col("path")))
             .groupBy("key").agg(F.max(F.struct("verdict", "host", "path")).alias("rule")))
    prefixes = F.explode(F.sequence(F.instr("key", "?"), F.length("key")))
    stacks = (rules.select("key", prefixes.alias("n")).withColumn("prefix", F.expr("substring(key, 1, n)"))
              .join(rules.select(F.col("key").alias("prefix"), "rule"), "prefix")
              .groupBy("key").agg(F.collect_list(F.struct("n", "prefix", "rule")).alias("stack")))
    depth = rules.agg(F.max(F.size(F.split("rule.host", r"\.")))).first()[0] or 0

    distinct = judged.where("host <> ''").select("host", "path").distinct().withColumn("labels", _labels(F.col("host")))
    above = F.explode(F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(depth, 1)))),
                                  lambda n: F.slice("labels", 1, n)))
    asked = distinct.select("host", "path", above.alias("domain")).select("host", "path", _key(F.col("domain"), F.col("path")).alias("key"))
    opened = stacks.select("key", F.lit(False).alias("asks"), "stack")
    events = asked.withColumn("asks", F.lit(True)).unionByName(opened, allowMissingColumns=True)
    swept = with_latest(in_order(events, ["key", "asks", "host", "path"], "url-sweep"), F.when(~F.col("asks"), F.col("stack")), "open")

    fitting = F.filter("open", lambda rule: F.startswith(F.col("key"), rule["prefix"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r["rule"]["host"]) + F.length(r["rule"]["path"])).alias("length"), F.length(r["rule"]["host"]).alias("host_length"),
        F.concat(r["rule"]["host"], r["rule"]["path"]).alias("rule"), r["rule"]["verdict"].alias("verdict"))))
    best = swept.where("asks").groupBy("host", "path").agg(F.max(longest).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
