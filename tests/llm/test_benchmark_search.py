"""Benchmark search against a comparison of every item with every place of every document."""

from __future__ import annotations

import random

from immunolake.llm import decontamination

WORDS = [a + b for a in "bdfgkl" for b in ("an", "er", "is", "om", "ul")]


def held_at(item: list[str], words: list[str]) -> set[tuple[int, float]]:
    """All places where at least four fifths of the item's words stand."""
    if len(item) < 5:
        return {(0, 1.0)} if item and item == words else set()
    shares = {at: sum(0 <= at + i < len(words) and words[at + i] == w for i, w in enumerate(item)) / len(item)
              for at in range(-len(item), len(words))}
    return {(at, share) for at, share in shares.items() if share >= 0.8}


def test_items_of_all_lengths_match_brute_force(spark):
    rng = random.Random(5)
    items = {n: rng.choices(WORDS, k=n) for n in range(1, 25)} | {30: ["da"] * 6, 31: []}
    docs = {}
    for n, item in items.items():
        for copy in range(6):
            changed = list(item)
            for at in rng.sample(range(n), min(n, 31) // 5) if n < 30 else []:
                changed[at] = "new"
            around = [rng.choices(WORDS, k=rng.randrange(40)) for _ in range(2)] if copy else [[], []]
            docs[n * 10 + copy] = around[0] + (changed if copy % 2 else item) + around[1]
    docs[1] = ["da"] * 9
    text = lambda words, i: "\n" * (i % 3) + "  ".join(words).upper() + " " * (i % 2)
    found = decontamination.contaminated_passages(
        spark.createDataFrame([(i, text(w, i)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, text(w, i + 1)) for i, w in items.items()], "item_id long, text string"))
    wanted = {(d, i, at, share) for d, words in docs.items() for i, item in items.items() for at, share in held_at(item, words)}
    assert {tuple(r) for r in found.collect()} == wanted
    assert {(n * 10 + copy, n) for n in range(5, 25) for copy in range(6)} <= {w[:2] for w in wanted}


def test_without_short_items_documents_are_not_searched_for_them(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "doc_id long, text string")
    seeds = spark.createDataFrame([], "item_id long, text string")
    hits = decontamination._hits(docs.withColumnRenamed("doc_id", "key"), seeds, decontamination.SHORT_MASKS, "none").distinct()
    hits.collect()
    assert "Generate" not in hits._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
