"""Mix sources to target weights along a curriculum that changes over training time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.tables import in_order, stored, with_total_before

# Weights at the start and the end of training, dealt to the sources in turn; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MOST_COPIES = 3
BINS = 512
WORD = r"[^\x20\x09-\x0D]+"


def with_words(docs: DataFrame) -> DataFrame:
    """Add size, the number of words (none in a null text), and draw, a hash that places the document in its source's queue."""
    return docs.withColumns({"size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"),
                             "draw": F.xxhash64("doc_id", "text")})


def source_targets(rows: DataFrame, schedules: Sequence[tuple[float, float]], most_copies: int) -> DataFrame:
    """Per source of `rows` (source, size, draw): number, source_size, start and end weight, target and queue.

    A linear schedule's integral is the mean of its ends; the targets share the total size by it.
    None exceeds `most_copies` times its source's size: the excess goes to the others by weight.
    A source's documents queue in BINS bins by their draw; `queue` has the words before each
    bin and those in it.
    """
    bins = rows.groupBy("source", F.pmod("draw", F.lit(BINS)).cast("int").alias("bin")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    sizes = (bins.withColumn("before", before).groupBy("source")
             .agg(F.sum("words").alias("source_size"),
                  F.map_from_entries(F.collect_list(F.struct("bin", F.struct("before", "words")))).alias("places"))
             .withColumn("unnamed", F.col("source").isNull()))
    sources = with_total_before(in_order(sizes, ["unnamed", "source"], "sources"), F.lit(1), "number")
    queue = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda bin: F.try_element_at("places", bin)).alias("queue")
    turn = (F.col("number") % len(schedules)).cast("int")
    start, end = (F.element_at(F.array(*map(F.lit, ends)), turn + 1) for ends in zip(*schedules))
    sources = stored(sources.select("source", "number", "source_size", queue, start.alias("start"), end.alias("end"))
                     .withColumn("weight", (F.col("start") + F.col("end")) / 2), "sources")
    most, total, level, before = F.col("source_size") * most_copies, F.sum("source_size"), 0.0, None
    while level != before:  # words per unit of weight, which rises as sources reach their most
        full = most <= F.col("weight") * level
        left, weight = sources.agg(total - F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (left / weight if weight else level), level
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def training_time(part: Column) -> Column:
    """When a source whose weight runs linearly from `start` to `end` has used the share `part` of its target."""
    start, end = F.col("start"), F.col("end")
    return (start + end) * part / (start + F.sqrt(start * start + (end * end - start * start) * part))


def with_times(rows: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Add source_size, target and times to `rows` (source, size and draw).

    A source's queue is taken again and again until its target is met, to within a bin or half a
    document, whichever is more. The rest of its draw places a document within its bin. `times`
    holds, for each copy taken, the training time from 0 to 1 at which the source's cumulative
    demand reaches the document's middle.
    """
    place = F.get("queue", F.pmod("draw", F.lit(BINS)).cast("int"))
    within = F.shiftrightunsigned("draw", BINS.bit_length() - 1) / 2.0 ** (65 - BINS.bit_length())
    middle = place["before"] + F.col("size") / 2 + within * (place["words"] - F.col("size"))
    copies = F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), lambda turn: turn * F.col("source_size") + middle)
    times = F.transform(F.filter(copies, lambda at: at < F.col("target")), lambda at: training_time(at / F.col("target")))
    return (rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("times", times).select(*rows.columns, "source_size", "target", "times"))


def mix_plan(docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, most_copies: int = MOST_COPIES) -> DataFrame:
    """How much of each document the mix takes: one row per input row.

    `docs` has doc_id, text and source; other columns are ignored. Returns doc_id, size,
    source_size, target, taken, words that the mix takes of the document with repeats counted, and
    times, the training time from 0 to 1 of each copy. Rows are sorted by their first time, those not taken first.
    Documents without words add nothing; a null source is a source of its own, the last.
    """
    rows = stored(with_words(docs.select("doc_id", "text", "source")).drop("text"), "mix")
    plan = with_times(rows, source_targets(rows, schedules, most_copies), most_copies).withColumn("first", F.get("times", F.lit(0)))
    return plan.repartitionByRange("first", "draw").sortWithinPartitions("first", "draw").select(
        "doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"), "times")


def mixed(docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of `docs` in training order, each as often as the mix takes it.

    Texts move once, into that order: what places them is one small row per source.
    """
    targets = source_targets(with_words(docs.select("doc_id", "text", "source")), schedules, most_copies)
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)), "doc_id", "text", "source")
    copies = with_times(with_words(rows).drop("doc_id", "text"), targets, most_copies).select(*names, "draw", F.explode("times").alias("time"))
    ordered = copies.repartitionByRange("time", "draw").sortWithinPartitions("time", "draw")
    return ordered.select(*(F.col(n).alias(c) for c, n in zip(docs.columns, names)))
