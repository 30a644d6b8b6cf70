"""The Merkle manifest, hard negatives and document fingerprints against brute-force versions,
on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from immunolake.llm import fingerprints, hard_negatives, merkle
from immunolake.llm.ranking import ranked

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, hash string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(hashes: list[str]) -> list[list[str]]:
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def way_up(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    way = []
    for nodes in tree[:-1]:
        first = i - i % 3
        way.append((nodes[first:i], nodes[i + 1:first + 3]))
        i //= 3
    return way


def expected_checks(rows: list[tuple], copies: list[str | None]) -> Counter:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(field, (r[0], r[3], r[2], r[4], text)))
    sources = defaultdict(list)
    for r, copy in zip(rows, copies):
        sources[r[3]].append((r[0], leaf(r, r[1]), leaf(r, copy)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        sources[name].sort(key=lambda x: (x[0] is not None, x[0] or 0))
        trees.append(levels([x[1] for x in sources[name]]))
    top = levels([t[-1][0] for t in trees])
    result = Counter()
    for k, name in enumerate(names):
        for i, (doc_id, own, folded) in enumerate(sources[name]):
            way = way_up(trees[k], i) + way_up(top, k)
            for before, after in way:
                folded = sha(*before, folded, *after)
            proof = "".join(h for before, after in way for h in before + after)
            result[doc_id, own, trees[k][-1][0], top[-1][0], proof, folded, folded == top[-1][0]] += 1
    return result


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 95, None: 1, "é": 9, "b": 82, "c": 4}, {"a": 7, "b": 1}])
def test_documents_are_checked_by_their_way_to_the_root(spark, counts):
    rows = [(i, f"line {i}\nend" if i % 5 else None, None if i % 7 == 0 else "xx", source, i if i % 3 else None, "n", "h")
            for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(None, "", "xx", "a", 0, "n", "h")] * 2 * (len(counts) > 2)  # repeated rows without an id
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS)
    damaged = F.when(docs["doc_id"] % 2 == 0, F.replace(docs["text"], F.lit("\n"), F.lit(""))).otherwise(docs["text"])
    text = lambda name: F.lower(F.hex(name))
    found = merkle.check_documents(docs, damaged).select(
        "doc_id", *[text(c) for c in ("leaf", "subroot", "root", "proof", "folded_root")], "verified").collect()
    copies = [r[1].replace("\n", "") if r[1] and r[0] is not None and r[0] % 2 == 0 else r[1] for r in rows]
    assert Counter(map(tuple, found)) == expected_checks(rows, copies)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert merkle.check_documents(docs, docs["text"]).count() == 0


def test_places_in_an_order(spark):
    rows = [(g, i % 40) for g in ("a", "b", None) for i in range(100 if g == "a" else 3)]
    found = ranked(spark.createDataFrame(rows, "g string, v int"), "g", "v").collect()
    for group in ("a", "b", None):
        mine = sorted((r for r in found if r.g == group), key=lambda r: r["at"])
        assert [r["at"] for r in mine] == list(range(len(mine))) and {r["size"] for r in mine} == {len(mine)}
        assert [r.v for r in mine] == sorted(r.v for r in mine)
    trees = {r.g: r.tree for r in found}
    assert trees[None] < trees["a"] < trees["b"]


VECTORS = "vec_id long, embedding array<float>, label int, score string"


def expected_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    known = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    size = max(len(v) for _, v in known.values())
    ids = sorted(known)
    whole = {i: np.floor(256 * np.array(known[i][1] + [0.0] * (size - len(known[i][1])), np.float32).astype(float)) for i in ids}
    found = set()
    for a in anchors & set(ids):
        scored = sorted((-int(whole[a] @ whole[i]), i) for i in ids if i != a)
        for minus, positive in [x for x in scored if known[x[1]][0] == known[a][0]][:5]:
            fit = [(-s, i) for s, i in scored if known[i][0] != known[a][0] and 80 * -minus <= 100 * -s <= 100 * -minus]
            found |= {(a, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(fit[:5], 1)}
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 10)
    random_ = np.random.default_rng(3)
    middles = random_.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + spread * random_.normal(size=8)).astype(np.float32).tolist(), i % 4, "s") for i in range(600)]
    rows += [(1000 + i, rows[20][1], i % 2, "s") for i in range(60)]  # ties
    rows += [(20, rows[20][1], 0, "s"), (2000, None, 1, "s"), (2020, [float("nan")] * 8, 1, "s"), (2040, rows[0][1], None, "s"),
             (None, rows[0][1], 1, "s"), (2060, [1.0, None], 1, "s"), (2080, [0.5, 0.5], 1, "s"), (2100, [], 1, "s")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).collect()
    expected = expected_negatives(rows, {i for i in range(0, 3000, 20)})
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_search_skips_cells_that_cannot_matter(monkeypatch):
    import pandas as pd

    random_ = np.random.default_rng(5)
    middles = 500 * random_.normal(size=(10, 8))
    vectors = np.floor(middles[np.arange(2000) % 10] + random_.normal(size=(2000, 8))).astype(np.int64)
    rows = pd.DataFrame({"vec_id": np.arange(2000), "label": 1, "vector": [v.tobytes() for v in vectors]})
    index = hard_negatives.MultiIndex(rows, [hard_negatives.train_codebook(half, 10)
                                             for half in np.split(vectors.astype(float), 2, axis=1)])
    visited = []
    order = hard_negatives.cells_by_bound
    monkeypatch.setattr(hard_negatives, "cells_by_bound", lambda *b: (visited.append(c) or c for c in order(*b)))
    (ids, scores), = index.search(0, 1, vectors[0].astype(float), True, [(-np.inf, np.inf)], 5)
    assert sorted(scores) == sorted((vectors[1:] @ vectors[0]).tolist())[-5:]
    assert len(visited) < 20 and [b for b, *_ in visited] == sorted((b for b, *_ in visited), reverse=True)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 20 == 0).count() == 0


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_sketches_tell_how_much_texts_share(spark):
    words = lambda seed, n: " ".join(f"w{random.Random(seed * 100_000 + i).randrange(5000)}" for i in range(n))
    long, other = words(1, 6000), words(2, 6000)
    part = " ".join(long.split()[1000:2500])
    pairs = [(long, long.upper(), 1.0), (long, part, 1.0), (long, other, 0.0), (f"{part} {other}", long, None), (None, " \n", 1.0),
             ("", long, 0.0), ("one two", "One\ttwo ", 1.0), (words(3, 60), words(3, 40), None), (part, part + " " + other, 1.0)]
    texts = spark.createDataFrame([(i, *p[:2]) for i, p in enumerate(pairs)], "words long, a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(texts, "a", "sa"), "b", "sb")
    found = both.select("words", fingerprints.likeness(F.col("sa"), F.col("sb")).alias("like"), F.size("sa").alias("n"),
                        fingerprints.as_text(F.col("sa")).alias("print")).orderBy("words").collect()
    for row, (a, b, like) in zip(found, pairs):
        sets = shingles(a), shingles(b)
        true = len(sets[0] & sets[1]) / min(map(len, sets)) if all(sets) else like
        assert row["like"] == pytest.approx(true, abs=0.1 if like is None else 0.0)
        assert row["n"] == pytest.approx(len(sets[0]) / 8, rel=0.2) or row["n"] == min(len(sets[0]), 16)
        assert len(row["print"]) == 16 * row["n"]


def test_sketches_merge(spark):
    halves = [" ".join(f"{s}{i}" for i in range(n)) for s, n in (("a", 900), ("b", 30), ("c", 3), ("d", 0))]
    rows = [(a, b) for a in halves for b in halves]
    texts = fingerprints.with_sketch(fingerprints.with_sketch(spark.createDataFrame(rows, "a string, b string"), "a", "sa"), "b", "sb")
    for row in texts.select("sa", "sb", fingerprints.merged(F.col("sa"), F.col("sb")).alias("m")).collect():
        both = sorted({*row.sa, *row.sb})
        below = [h for h in both if h < fingerprints.THRESHOLD]
        assert row.m == (below if len(below) >= 16 else both[:16])
