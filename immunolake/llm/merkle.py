"""A Merkle manifest of a dataset: one root hash that vouches for every row.

Each document is a leaf. The leaves of a source form a tree in order of doc_id, three
to a parent, and the roots of the sources form a tree of their own. All levels are
stored as rows that name their parent and hold their siblings' hashes. To check one
document, a recursive query climbs these rows from its leaf: it gathers the siblings
and hashes its way up, and the document is genuine if it arrives at the root.

Documents below one node share the way from there to the root. That way is climbed
once for each node ``TRUNK`` levels up, so a leaf carries few siblings along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.ranking import ranked
from immunolake.llm.staging import stage
from immunolake.plans.sizing import broadcast_if_small
from immunolake.session import scratch_path

FANOUT = 3
TRUNK = 4
HASH_BYTES = 32
TOP_TREE = -1  # the tree of the sources' roots; others have the number of their first row

CLIMB_SQL = """
WITH RECURSIVE climb (start, node, hash, path, arrived) AS (
    SELECT start, node, hash, CAST(ARRAY() AS ARRAY<STRUCT<before: BINARY, after: BINARY>>), arrived FROM {starts}
    UNION ALL
    SELECT c.start, n.parent, unhex(sha2(lower(hex(concat(n.before, c.hash, n.after))), 256)),
           concat(c.path, array(struct(n.before, n.after))), n.arrives
    FROM climb c JOIN {links} n ON c.node = n.node
    WHERE NOT c.arrived
)
SELECT start, node, hash, path FROM climb WHERE arrived LIMIT ALL
"""


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_text(hashes: Column) -> Column:
    return F.lower(F.hex(hashes))


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row. Each field is written with its length, so no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def build_levels(leaves: DataFrame, folder: str) -> DataFrame:
    """Build the trees above ``leaves`` (tree, at, size, hash) and return their roots (tree, level, hash).

    ``folder`` gets a subfolder for each level, with a row for each run of nodes with one
    parent: tree, up (the parent's place), size (nodes of the level) and run (their hashes)."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    height = max(1, sum(FANOUT ** k < largest for k in range(64)))
    nodes, roots = leaves.select("tree", "at", "size", "hash"), []
    for level in range(height + 1):
        roots.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "hash"))
        if level == height:
            break
        run = (nodes.where("size > 1").groupBy("tree", F.expr(f"at div {FANOUT}").alias("up"), "size")
               .agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("run")))
        joined = lambda hashes: F.aggregate(hashes, F.lit(b""), lambda done, h: F.concat(done, h))
        path = f"{folder}/level={level}"
        run.select("tree", "up", "size", joined(F.col("run.hash")).alias("run")).write.parquet(path)
        nodes = (spark.read.schema("tree long, up long, size long, run binary").parquet(path)
                 .select("tree", F.col("up").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
                         digest(as_text(F.col("run"))).alias("hash")))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return stage(found, "tree-roots")


def parent_links(spark: SparkSession, folder: str) -> DataFrame:
    """The stored levels as one row for each node that has a parent: node, hash, parent,
    before and after (its siblings' hashes) and top (whether the parent is the root of its tree)."""
    runs = (spark.read.schema("tree long, up long, size long, run binary, level int").parquet(folder)
            .select("*", F.explode(F.expr(f"sequence(0, length(run) div {HASH_BYTES} - 1)")).alias("i")))
    return runs.select(
        _node(F.col("tree"), F.col("level"), F.col("up") * FANOUT + F.col("i")).alias("node"),
        F.expr(f"substring(run, {HASH_BYTES} * i + 1, {HASH_BYTES})").alias("hash"),
        _node(F.col("tree"), F.col("level") + 1, F.col("up")).alias("parent"),
        F.expr(f"substring(run, 1, {HASH_BYTES} * i)").alias("before"),
        F.expr(f"substring(run, {HASH_BYTES} * (i + 1) + 1)").alias("after"),
        (F.col("size") <= FANOUT).alias("top"))


@dataclass
class Manifest:
    """The stored tree of a dataset.

    leaves: the columns given, and node, hash and size (the leaves of the source);
    links: see ``parent_links``; subroots: tree, node, hash; root: the hash of all, null without rows."""

    leaves: DataFrame
    links: DataFrame
    subroots: DataFrame
    root: bytes | None


def build_manifest(leaves: DataFrame, source: str, *order: str) -> Manifest:
    """Build and store the tree over ``leaves``, which have a column ``hash``.

    Leaves of one ``source`` ascend by ``order``, nulls first; equal ones may stand in
    either order. Sources ascend too, the null source first."""
    spark = leaves.sparkSession
    folder = scratch_path(spark, "merkle-levels")
    placed = stage(ranked(leaves, source, *order), "merkle-leaves")
    subroots = build_levels(placed, f"{folder}/sources").select(
        F.lit(0).alias("all"), F.col("tree").alias("of"), _node(F.col("tree"), F.col("level"), F.lit(0)).alias("subroot"), "hash")
    tops = stage(ranked(subroots, "all", "of").withColumn("tree", F.lit(TOP_TREE).cast("long")), "merkle-subroots")
    root = build_levels(tops, f"{folder}/top").select("hash").first()
    # In the tree of the sources, the lowest nodes are the sources' own roots.
    named = tops.select(_node(F.col("tree"), F.lit(0), F.col("at")).alias("node"), "subroot")
    top_links = (parent_links(spark, f"{folder}/top").join(broadcast_if_small(named), "node", "left")
                 .withColumn("node", F.coalesce("subroot", "node")).drop("subroot"))
    return Manifest(placed.withColumn("node", _node(F.col("tree"), F.lit(0), F.col("at"))).drop("tree", "at"),
                    parent_links(spark, f"{folder}/sources").unionByName(top_links),
                    tops.select(F.col("of").alias("tree"), F.col("subroot").alias("node"), "hash"),
                    bytes(root[0]) if root else None)


def climb(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Ascend from each of ``starts`` (start, node, hash, arrived) along ``links`` until a link ``arrives``.

    Returns start, the node reached, the hash made on the way, and path, the siblings met."""
    return starts.sparkSession.sql(CLIMB_SQL, starts=starts, links=links)


def fold(hash_: Column, path: Column) -> Column:
    """The hash at the end of ``path`` for a node with this hash."""
    return F.aggregate(path, hash_, lambda h, run: digest(as_text(F.concat(run["before"], h, run["after"]))))


def check_copies(manifest: Manifest, copy_hash: str, *kept: str) -> DataFrame:
    """Climb from a copy of every document, given by its leaf hash in the column ``copy_hash``.

    Returns the columns ``kept`` of the leaves, and subroot, proof (the siblings' hashes from
    the leaf to the root, one after another) and folded_root, which is the root if the copy is genuine."""
    links, tree, level = manifest.links, F.col("parent.tree"), F.col("node.level")
    alone = F.lit(manifest.subroots.limit(2).count() < 2)  # then the source's root is the root of all
    low = (tree != TOP_TREE) & (level < TRUNK)
    forks = (links.where((tree != TOP_TREE) & (level == TRUNK)).select("node", "hash", F.lit(False).alias("arrived"))
             .unionByName(manifest.subroots.where(level <= TRUNK).select("node", "hash", alone.alias("arrived"))))
    trunk = climb(forks.withColumn("start", F.col("node")),
                  links.where(~low).withColumn("arrives", F.col("top") & (alone | (tree == TOP_TREE))))
    trunk = stage(trunk.select(F.col("start").alias("fork"), F.col("path").alias("trunk"), F.col("start.tree").alias("tree"))
                  .join(manifest.subroots.select("tree", F.col("hash").alias("subroot")), "tree").drop("tree"), "merkle-trunks")
    starts = manifest.leaves.select(F.struct(*kept).alias("start"), "node", F.col(copy_hash).alias("hash"),
                                    (F.col("size") == 1).alias("arrived"))
    climbed = climb(starts, links.where(low).withColumn("arrives", F.col("top") | (level == TRUNK - 1)))
    siblings = F.aggregate(F.concat("path", "trunk"), F.lit(b""), lambda done, run: F.concat(done, run["before"], run["after"]))
    return (climbed.join(trunk, climbed["node"] == trunk["fork"])
            .select("start.*", "subroot", siblings.alias("proof"), fold(F.col("hash"), F.col("trunk")).alias("folded_root")))


def check_documents(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of each document, whose text is ``copied_text``.

    Returns doc_id, leaf, subroot (the root of its source), root, proof, folded_root (all hashes as bytes)
    and verified. Every row is a leaf, repeated ones too. Null fields count as such, not as
    empty; rows without a source are a source of their own."""
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_hash(*fields, docs["text"]).alias("hash"),
                         leaf_hash(*fields, copied_text).alias("copy"))
    manifest = build_manifest(stage(leaves, "leaf-hashes"), "source", "doc_id")
    root = F.lit(manifest.root).cast("binary")
    return check_copies(manifest, "copy", "doc_id", "hash").select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"), "proof", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
