"""Packing of tokenized documents into training sequences of one length.

Documents are cut into full sequences and a remainder. Remainders fall into
length classes; a linear program over the histogram of classes finds patterns
that fill sequences (column generation, priced by a knapsack), and the remainders
of a class, ranked across the corpus, take the places of its patterns in turn.
Remainders that no well-filled pattern takes are laid end to end and cut where a
sequence ends. A sequence needs padding only for what its classes round up.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolake.llm.cutting_stock import fill_patterns
from immunolake.llm.staging import stage
from immunolake.llm.token_ids import TokenIds, tokenizer_path
from immunolake.plans.sizing import broadcast_if_small
from immunolake.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_ID = 0
CLASS_TOKENS = 8  # remainders are rounded up to a multiple of this to find patterns
WELL_FILLED = 0.99  # patterns below this are not used

PIECES_TYPE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, slot int"


def _tokenize(path: str, end_id: int, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, chunk = TokenIds.load(path), TaskContext.get().partitionId()
        end, blocks, seen = end_id.to_bytes(4, "little"), 0, Counter()
        for batch in batches:
            ids, rows = [i + end for i in encoder.encode([t or "" for t in batch["text"]])], []
            for one in ids:
                full, rest = divmod(len(one) // 4, size)
                kind = -(-rest // CLASS_TOKENS)
                rows.append((chunk, kind, full, blocks, seen[kind]))
                blocks += full
                seen[kind] += 1
            out = pd.DataFrame(rows, columns=["chunk", "kind", "full", "block_rank", "rank"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"), ids=ids)

    return run


class Placement:
    """Where the remainder of a class and rank goes, from the patterns found."""

    def __init__(self, histogram: dict[int, int], size: int, first_sequence: int):
        self.size, room = size, size // CLASS_TOKENS
        self.runs: dict[int, list[tuple[int, int, int, int]]] = {}  # (first rank, copies, sequence, slot)
        self.placed: Counter = Counter()
        sequence = first_sequence
        for pattern, times in fill_patterns(histogram, room):
            if sum(n * c for n, c in pattern.items()) < WELL_FILLED * room:
                continue
            slot = 0
            for kind, copies in pattern.items():
                self.runs.setdefault(kind, []).append((self.placed[kind], copies, sequence, slot))
                self.placed[kind] += copies * times
                slot += copies
            sequence += times
        self.loose_sequence, self.loose_start, at = sequence, {}, 0
        for kind in sorted(histogram):
            self.loose_start[kind] = at
            at += (histogram[kind] - self.placed[kind]) * kind * CLASS_TOKENS

    def of(self, kind: int, rank: int, length: int) -> list[tuple[int, int, int]]:
        """(tokens, sequence, slot) of the one or two parts of a remainder."""
        if rank < self.placed[kind]:
            runs = self.runs[kind]
            first, copies, sequence, slot = runs[bisect_right(runs, rank, key=lambda run: run[0]) - 1]
            ahead, copy = divmod(rank - first, copies)
            return [(length, sequence + ahead, slot + copy)]
        at = self.loose_start[kind] + (rank - self.placed[kind]) * kind * CLASS_TOKENS
        ahead, offset = divmod(at, self.size)
        fits = min(length, self.size - offset)
        parts = [(fits, self.loose_sequence + ahead, offset)]
        return parts + [(length - fits, self.loose_sequence + ahead + 1, 0)] * (fits < length)


def _place(placement: Placement, size: int):
    def pieces(row) -> Iterator[tuple]:
        tokens, start = len(row.ids) // 4, 0
        parts = [(size, row.first_block + row.block_rank + i, 0) for i in range(row.full)]
        if row.kind:
            parts += placement.of(row.kind, row.first_rank + row.rank, tokens - row.full * size)
        for length, sequence, slot in parts:
            yield row.doc_id, start, length, row.ids[4 * start:4 * (start + length)], tokens, sequence, slot
            start += length

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            out = pd.DataFrame([p for row in batch.itertuples(index=False) for p in pieces(row)],
                               columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "slot"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: doc_id, start (in its document), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, and slot, the order of
    pieces in their sequence.

    Null texts count as empty; every document ends with ``end_id``, so each has at
    least one piece. Repeated rows and rows without doc_id are packed each. Only
    the number of remainders by class reaches the driver."""
    tokens = stage(docs.select("doc_id", "text").mapInPandas(
        _tokenize(tokenizer_file, end_id, size),
        "chunk int, kind int, full int, block_rank long, rank long, doc_id long, ids binary"), "token-ids")
    by_chunk = tokens.groupBy("chunk", "kind").agg(F.count("*").alias("rows"), F.sum("full").alias("blocks"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = stage(by_chunk, "chunk-classes")
    ranks = counts.select("chunk", "kind", F.coalesce(
        F.sum("rows").over(earlier.partitionBy("kind")), F.lit(0)).alias("first_rank"))
    per_chunk = counts.groupBy("chunk").agg(F.sum("blocks").alias("blocks"))
    blocks = per_chunk.select("chunk", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_block"))
    histogram = {r.kind: r.rows for r in counts.groupBy("kind").agg(F.sum("rows").alias("rows")).collect()}
    histogram.pop(0, None)
    all_blocks = counts.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    first = stage(ranks.join(blocks, "chunk"), "chunk-ranks")
    return (tokens.join(broadcast_if_small(first), ["chunk", "kind"])
            .mapInPandas(_place(Placement(histogram, size, all_blocks), size), PIECES_TYPE))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per training sequence: its ids, and the doc_id and length of each piece."""
    ordered = F.array_sort(F.collect_list(F.struct("slot", "start", "doc_id", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"),
                    F.aggregate("p.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids")))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every piece of the ``documents`` table."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path())
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                          "sequence_id", "slot")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot"))
