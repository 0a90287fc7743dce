"""The source mix: targets, limits, order and odd rows."""

from __future__ import annotations

from itertools import groupby

import pytest

from cabcast.llm import mixing

SCHEMA = "doc_id long, text string, source string, time string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (1 + i % 7), f"s{i % 4}", "x", -1) for i in range(2000)]
    rows += [(5000, None, "s0", None, None), (5001, "", None, None, None), (5002, "a b", None, None, None), (None, "c", "s1", None, None)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_sources_come_near_their_targets(docs):
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == docs.count()
    assert (plan["taken"] <= 3 * plan["size"]).all()
    by_target = plan.groupby(["target", "source_size"])["taken"].sum().reset_index()
    assert (abs(by_target["taken"] - by_target["target"]) <= 7 + by_target["source_size"] / mixing.BINS).all()
    assert by_target["target"].sum() == pytest.approx(plan["size"].sum())


def test_no_target_exceeds_three_times_its_source(spark):
    rows = [(1, "a b", "a", "", 0)] + [(i, "w " * 50, "b", "", 0) for i in range(2, 30)]
    plan = {r["doc_id"]: r for r in mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert plan[1]["target"] == 6 and plan[1]["taken"] == 6
    assert plan[2]["target"] == 28 * 50 + 2 - 6


def test_mixed_rows_agree_with_the_plan_and_keep_their_columns(docs):
    rows = mixing.mixed(docs)
    assert rows.columns == docs.columns
    taken = rows.where("doc_id is not null and text <> ''").groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    plan = mixing.mix_plan(docs.where("doc_id between 1 and 1999")).count()
    assert plan == 1999 and taken.max() <= 3 * 2
    planned = mixing.mix_plan(docs).where("taken > 0 and doc_id between 1 and 1999").selectExpr("doc_id", "taken div size as n").toPandas().set_index("doc_id")["n"]
    assert (taken.reindex(planned.index) == planned).all()


def test_weights_change_over_time(docs):
    order = [r["source"] for r in mixing.mixed(docs).select("source").collect()]
    half = len(order) // 2
    assert order[:half].count("s0") > order[half:].count("s0")
    assert order[half:].count("s2") > 1.2 * order[:half].count("s2")


def test_sources_alternate_at_every_point_of_the_order(spark):
    rows = [(i, "word", f"s{i % 2}", "", 0) for i in range(40_000)]
    order = [r["source"] for r in mixing.mixed(spark.createDataFrame(rows, SCHEMA)).select("source").collect()]
    longest = max(len(list(run)) for source, run in groupby(order) if source == "s1")
    assert longest < 20


def test_plan_is_sorted_by_training_time(docs):
    times = [r["times"] for r in mixing.mix_plan(docs).collect()]
    first = [own[0] for own in times if own]
    assert first == sorted(first) and 0 <= first[0] and max(map(max, filter(None, times))) <= 1


def test_empty_table(spark):
    assert mixing.mix_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0
