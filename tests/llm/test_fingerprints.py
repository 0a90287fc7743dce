"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from cabcast.llm import fingerprints

SCHEMA = "doc_id long, text string, print string, component_id long"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    for space in "\t\n\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int, int]], radius: int = 2) -> dict[int, int]:
    group = {i: i for i, _ in prints}
    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    texts = [None, "", " \t\n", "One", "one", "É a", "é a", "a b", "x y z"]
    for _ in range(25):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([5, 60, 400]))]
        for _ in range(4):
            texts.append(" ".join(words))
            words = [*words]
            words[draw.randrange(len(words))] = "changed"
    return texts


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in fingerprints.group_by_fingerprint(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints}
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(prints)


def test_links_are_whole_in_a_crowded_bucket(spark):
    """About 1,000 values that differ from one in at most three bits, so that no bucket stays small."""
    draw, centre = random.Random(2), 0x0123456789ABCDEF
    values = {centre ^ sum({1 << draw.randrange(63) for _ in range(draw.randrange(4))}) for _ in range(1000)}
    found = {(r["a"], r["b"]) for r in fingerprints.links(spark.createDataFrame([(v,) for v in values], "print long"), 2).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}


def test_one_row_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)] + [(3, "One", "", 0), (None, "one", "", 0)], SCHEMA)
    kept = fingerprints.keep_one_of_each(docs)
    groups = plain_groups([(i, plain_fingerprint(t)) for i, t in enumerate(texts)])
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(groups.values()))
    assert fingerprints.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_with_the_same_id_are_judged_one_by_one(spark):
    """Made-up rows: the id 5 repeats one text of a group and is the first of another group."""
    rows = [(1, "a b c d"), (5, "a b c d"), (5, "p q r s"), (9, "p q r s"), (5, "p q r s"), (7, "k l m n"), (7, "w x y z")]
    kept = fingerprints.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d"), (5, "p q r s"), (7, "k l m n"), (7, "w x y z")]
