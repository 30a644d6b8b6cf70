"""Benchmark decontamination by spaced seeds, in DataFrame functions alone.

A spaced seed hashes a few of the words under a fixed mask and ignores the rest,
so a replaced word breaks fewer hashes than it would break plain shingles. Hashes
that a document shares with a benchmark item say where the item would have to lie
in the document; there the two are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.staging import document_key, shown_id, stage, unused_name
from immunolake.plans.sizing import broadcast_if_small
from immunolake.sources.tables import table_path

BLANKS = " \t\n\x0b\x0c\r"
# Word positions that each mask hashes; the positions between them may differ. Together
# they meet items of LONG_ITEM words or more however a fifth of the words is replaced.
MASKS = [(0, 2, 3, 4, 5), (0, 1, 2, 5, 6)]
LONG_ITEM = 12
# The same for items of FEWEST words or more: all ways to leave out one of five words.
SHORT_MASKS = [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
FEWEST = 5
SIMILARITY = 0.8


def words_of(text: Column, most: int = -1) -> Column:
    """Lower-case words, the last one with all that follows it once there are ``most``."""
    return F.split(F.lower(F.btrim(text, F.lit(BLANKS))), r"[\x20\x09-\x0D]+", most)


def _places(words: Column, masks: list[tuple[int, ...]]) -> Column:
    return F.greatest(F.size(words) - min(mask[-1] for mask in masks), F.lit(0))


def seed_hashes(words: Column, masks: list[tuple[int, ...]]) -> Column:
    """The hashes of all places under the first mask, then those under the next ones."""
    places = F.when(_places(words, masks) > 0, F.sequence(F.lit(0), _places(words, masks) - 1)).otherwise(
        F.array().cast("array<int>"))

    def hashed(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(places, lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + at) for at in mask]))

    return F.concat(*[hashed(number, mask) for number, mask in enumerate(masks)])


def _seeds(texts: DataFrame, name: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row a hash: the text's id and the place of the hash."""
    hashed = (texts.select(name, words_of(F.col("text")).alias("words"))
              .select(name, _places(F.col("words"), masks).alias("places"),
                      seed_hashes(F.col("words"), masks).alias("hashes")))
    # The outer form keeps Spark from testing the size of the hashes, made once more, on every text.
    return (hashed.select(name, "places", F.posexplode_outer("hashes").alias("at", "hash"))
            .select(name, "hash", (F.col("at") % F.col("places")).alias(f"{name}_at")))


def _hits(docs: DataFrame, items: DataFrame, masks: list[tuple[int, ...]], name: str) -> DataFrame:
    """Where an item would start in a document, by each hash that they share."""
    seeds = stage(_seeds(items, "item_id", masks), name)
    return (_seeds(docs, "key", masks).join(broadcast_if_small(seeds), "hash")
            .select("key", "item_id", (F.col("key_at") - F.col("item_id_at")).alias("word_at")))


def _equal_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that consist of the words of an item with under ``FEWEST`` words."""
    few = lambda texts, name: (texts.select(name, words_of(F.col("text"), FEWEST).alias("words"))
                               .where(F.size("words") < FEWEST))
    return few(docs, "key").join(broadcast_if_small(few(items, "item_id")), "words").select(
        "key", "item_id", F.lit(0).alias("word_at"), F.lit(1.0).alias("similarity"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Where documents hold benchmark items: key, item_id, word_at, similarity.

    An item counts as held if at least ``similarity`` of its words stand at their
    places. Items under ``FEWEST`` words are too common for that: they match only
    documents that consist of just these words. Null and empty texts match nothing.
    Repeated rows give one row; the key is doc_id, or a stand-in where that is null."""
    keyed = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), "text").where("text is not null")
    items = benchmark.where(F.btrim("text", F.lit(BLANKS)) != "").select("item_id", "text").distinct()
    length = F.size(words_of(F.col("text")))
    # Without short items, adaptive execution drops the reading of the documents for them.
    hits = _hits(keyed, items.where(length >= LONG_ITEM), MASKS, "long-item-seeds").union(
        _hits(keyed, items.where(length.between(FEWEST, LONG_ITEM - 1)), SHORT_MASKS, "short-item-seeds"))
    places = stage(hits.distinct(), "benchmark-hits")
    item_words = items.select("item_id", words_of(F.col("text")).alias("item_words"))
    # Either text may start before the other one.
    ahead = lambda words, at: F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size("item_words"))
    same = F.size(F.filter(F.zip_with(ahead("words", F.col("word_at")), ahead("item_words", -F.col("word_at")),
                                      lambda a, b: a == b), lambda equal: equal))
    return (keyed.join(broadcast_if_small(places), "key").join(broadcast_if_small(item_words), "item_id")
            .select("key", "item_id", "word_at", "item_words", words_of(F.col("text")).alias("words"))
            .select("key", "item_id", "word_at", (same / F.size("item_words")).alias("similarity"))
            .where(F.col("similarity") >= similarity).union(_equal_texts(keyed, items)).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    key = unused_name(docs, "document_key")
    held = stage(contaminated_passages(docs, benchmark).select(F.col("key").alias(key)).distinct(), "contaminated")
    return (docs.withColumn(key, document_key(docs["doc_id"], docs["text"]))
            .join(broadcast_if_small(held), key, "left_anti").drop(key))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items held by documents: only documents that hold one appear."""
    found = contaminated_passages(spark.read.parquet(table_path(tables_dir, "documents")),
                                  spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select(shown_id(F.col("key")).alias("doc_id"), "item_id", "word_at", "similarity")
