"""Near duplicates by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most two bits agree in all but two of their
eight bytes. For each of the 28 pairs of bytes, fingerprints that agree outside
the pair form a shard; a shard holds at most 65,536 distinct fingerprints however
large the corpus is. Each shard is a BK-tree: children are keyed by their bit
distance to the parent, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.components import connected_components
from immunolake.llm.staging import document_key, shown_id, stage, unused_name
from immunolake.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# The bits that a shard's fingerprints share: all but those of two bytes.
SHARED_BITS = [~((255 << 8 * i) | (255 << 8 * j)) & (2 ** 64 - 1) for i, j in combinations(range(8), 2)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of a text, as a signed integer."""
    import xxhash

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), int, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - reach].tolist(), ends[reach:].tolist())], np.uint64)
    votes = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
                for part in np.array_split(hashes, len(hashes) // 10_000 + 1))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprint_batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(text) for text in batch], dtype="int64")


def fingerprints(text: Column) -> Column:
    """The SimHash of every text; see ``fingerprint``."""
    return F.pandas_udf(_fingerprint_batches, "long")(text)


class BKTree:
    """Fingerprints as nodes; each node's children by bit distance to it."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the fingerprints at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            if below := self.children[node]:
                open_nodes += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]
        return found

    def add(self, value: int) -> None:
        at, node = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while node != at:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), at)


def shard_links(values: list[int], nodes: list[int], radius: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that connect what the shard's fingerprints connect, one a node at most."""
    tree, root = BKTree(), list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, value in enumerate(values):
        for near in tree.within(value, radius):
            a, b = top(i), top(near)
            root[max(a, b)] = min(a, b)
        tree.add(value)
    return [(nodes[i], nodes[top(i)]) for i in range(len(values)) if root[i] != i]


def _link_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows (shard, shared, value, node) in; links (a, b) out."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rest.empty:
            continue
        shard, shared = rest["shard"].to_numpy(), rest["shared"].to_numpy()
        starts = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (shared[1:] != shared[:-1])))
        done, rest = rest.iloc[:starts[-1]], rest.iloc[starts[-1]:]  # the last shard may go on
        yield _links(done, starts)
    if rest is not None:
        yield _links(rest, np.array([0, len(rest)]))


def _links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    values, nodes, links = rows["value"].to_numpy().view(np.uint64), rows["node"].to_numpy(), []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a > 1:
            links += shard_links(values[a:b].tolist(), nodes[a:b].tolist())
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: key, fingerprint, component (the smallest key reachable).

    The key is doc_id, or a stand-in where that is null; rows with one doc_id
    count as one document. Texts without words have fingerprint zero and are
    linked like any other."""
    prints = stage(docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"),
                               fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("key").alias("node")), "distinct-fingerprints")
    as_long = lambda bits: F.lit(bits - 2 ** 64 if bits >= 2 ** 63 else bits).cast("long")
    shards = F.array(*[F.struct(F.lit(i).cast("byte").alias("shard"),
                                F.col("fingerprint").bitwiseAND(as_long(bits)).alias("shared"))
                       for i, bits in enumerate(SHARED_BITS)])
    near = (distinct.select(F.explode(shards).alias("s"), "fingerprint", "node")
            .select("s.shard", "s.shared", F.col("fingerprint").alias("value"), "node")
            .repartition("shard", "shared").sortWithinPartitions("shard", "shared")
            .mapInPandas(_link_shards, "a long, b long"))
    revised = (prints.groupBy("key").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
               .where("least <> most").select("key"))
    same_id = (prints.join(revised, "key", "left_semi").join(distinct, "fingerprint")
               .select(F.col("key").alias("a"), F.col("node").alias("b")))
    roots = connected_components(near.unionByName(same_id))
    component = (distinct.join(roots, distinct["node"] == roots["node"], "left")
                 .select("fingerprint", F.coalesce("root", distinct["node"]).alias("component")))
    return prints.join(component, "fingerprint").select("key", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns."""
    key = unused_name(docs, "document_key")
    first = (near_duplicates(docs).where("key = component").select(F.col("key").alias(key)).distinct())
    return (docs.withColumn(key, document_key(docs["doc_id"], docs["text"]))
            .join(first, key, "left_semi").dropDuplicates([key]).drop(key))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document of the ``documents`` table."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(shown_id(F.col("key")).alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        shown_id(F.col("component")).alias("component_id"))
