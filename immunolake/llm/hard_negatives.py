"""Hard negatives from embeddings: vectors of another label that score nearly as high as a true match.

Vectors are sorted into the cells of an inverted multi-index: one codebook for the first
half of the components and one for the second, a cell for each pair of centres. A search
visits cells by the highest score that any of their vectors could have: for each half,
the score of its centre and the reach of its radius. It stops once no cell left could
add to what it looks for, so results are exact.

Every task holds some of the cells and reads the anchors from shared storage, a batch
at a time; neither all vectors nor all anchors are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunolake.llm.staging import stage
from immunolake.session import scratch_path
from immunolake.sources.files import filesystem

SCALE = 256  # components are rounded down to this part of one
POSITIVES = 5
NEGATIVES = 5
NEAREST_SHARE = (80, 100)  # negatives score from 80 to 100 percent of the positive
SAMPLE_ROWS = 10_000  # most vectors that train the codebooks
CELL_ROWS = 500  # vectors a cell should have, on average
MOST_CENTRES = 256
TASK_ROWS = 50_000  # vectors that a task should hold
ANCHOR_BATCH = 1000


def train_codebook(vectors: np.ndarray, centres: int, turns: int = 8) -> np.ndarray:
    """Centres of the vectors by k-means, started from vectors spread over the sample."""
    book = np.unique(vectors, axis=0)
    book = book[np.linspace(0, len(book) - 1, min(centres, len(book))).astype(int)]
    for _ in range(turns):
        nearest = assign(vectors, book)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, vectors)
        counts = np.bincount(nearest, minlength=len(book))
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def assign(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    return np.argmin((book * book).sum(axis=1) - 2 * vectors @ book.T, axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of centres by descending sum of their bounds (the multi-sequence algorithm)."""
    a, b = np.argsort(-first), np.argsort(-second)
    if not len(a) or not len(b):
        return
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def _vectors(column: pd.Series) -> np.ndarray:
    """Vectors stored as bytes. Whole numbers below 2^53 are exact in doubles."""
    whole = np.frombuffer(b"".join(column), "<i8").reshape(len(column), -1) if len(column) else np.zeros((0, 0))
    return whole.astype(np.float64)


class MultiIndex:
    """Cells of vectors, and the radius of each half's centres."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray]):
        vectors = _vectors(rows["vector"])
        self.halves = np.split(np.arange(vectors.shape[1]), [len(books[0][0])])
        places = []
        self.centres, self.radii = [], []
        for half, book in zip(self.halves, books):
            nearest = assign(vectors[:, half], book)
            used, place = np.unique(nearest, return_inverse=True)
            radii = np.zeros(len(used))
            np.maximum.at(radii, place, np.linalg.norm(vectors[:, half] - book[nearest], axis=1))
            places.append(place)
            self.centres.append(book[used])
            self.radii.append(radii)
        cell = places[0] * len(self.radii[1]) + places[1]
        order = np.argsort(cell, kind="stable")
        used, starts = np.unique(cell[order], return_index=True)
        ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.cells = {divmod(int(c), len(self.radii[1])): (ids[at], labels[at], vectors[at])
                      for c, at in zip(used, np.split(order, starts[1:]))}

    def search(self, anchor: int, label: int, vector: np.ndarray, same_label: bool,
               windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest), the ids and scores of the ``most``
        best vectors of the same label, or of other ones; ties by smaller id."""
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        needed = np.array([low for low, _ in windows], float)
        bounds = [centres @ vector[half] + np.linalg.norm(vector[half]) * radii
                  for half, centres, radii in zip(self.halves, self.centres, self.radii)]
        slack = 1e-9 * sum(np.abs(b).max(initial=0) for b in bounds) + 1e-6  # for rounding in the bounds
        for bound, i, j in cells_by_bound(*bounds):
            if bound + slack < needed.min(initial=np.inf):
                break  # every window has all it can get
            if (i, j) not in self.cells:
                continue
            ids, labels, vectors = self.cells[i, j]
            scores = vectors @ vector
            fit = (scores >= needed.min()) & ((labels == label) == same_label) & (ids != anchor)
            if not fit.any():
                continue
            ids, scores = ids[fit], scores[fit]
            for w, (_, high) in enumerate(windows):
                fit = (scores >= needed[w]) & (scores <= high)
                if fit.any():
                    all_ids, all_scores = np.append(found[w][0], ids[fit]), np.append(found[w][1], scores[fit])
                    best = np.lexsort((all_ids, -all_scores))[:most]
                    found[w] = all_ids[best], all_scores[best]
                    if len(best) == most:
                        needed[w] = max(needed[w], found[w][1][-1])
        return found


def _read_anchors(folder: str) -> Iterator[pd.DataFrame]:
    from pyarrow import fs, parquet

    store, path = filesystem(folder)
    for file in store.get_file_info(fs.FileSelector(path)):
        if file.base_name.startswith("part-"):
            with store.open_input_file(file.path) as source:
                for batch in parquet.ParquetFile(source).iter_batches(ANCHOR_BATCH):
                    yield batch.to_pandas()


def _search_rows(books: list[np.ndarray], anchors: str, same_label: bool, most: int):
    """Search the vectors of a task for all anchors in a folder."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame()])
        if rows.empty:
            return
        index = MultiIndex(rows, books)
        for batch in _read_anchors(anchors):
            out = []
            for anchor, label, vector, windows in zip(batch["vec_id"], batch["label"], _vectors(batch["vector"]), batch["windows"]):
                found = index.search(anchor, label, vector, same_label, [(w["low"], w["high"]) for w in windows], most)
                out += [(anchor, w["of"], w["high"], i, int(s)) for w, (ids, scores) in zip(windows, found)
                        for i, s in zip(ids.tolist(), scores.tolist())]
            yield pd.DataFrame(out, columns=["anchor_id", "of", "high", "vec_id", "score"], dtype="int64")

    return run


def _whole_numbers(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.zeros((len(batch), size), np.int64)
            for row, vector in zip(vectors, batch["vector"]):
                row[:len(vector)] = np.floor(SCALE * np.asarray(vector, np.float64))
            yield batch.assign(vector=[row.tobytes() for row in vectors])

    return run


def _place(books: list[np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _vectors(batch["vector"])
            first, second = np.split(vectors, [books[0].shape[1]], axis=1)
            yield batch.assign(cell=assign(first, books[0]) * len(books[1]) + assign(second, books[1]))

    return run


def _first_windows(sample: pd.DataFrame):
    """The window in which an anchor's positives lie: their scores are no lower than the best in the sample."""
    ids, labels, vectors = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _vectors(sample["vector"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            windows = []
            for anchor, label, vector in zip(batch["vec_id"], batch["label"], _vectors(batch["vector"])):
                scores = np.sort((vectors @ vector)[(labels == label) & (ids != anchor)])
                low = int(scores[-POSITIVES]) if len(scores) >= POSITIVES else -2 ** 62
                windows.append([{"of": anchor, "low": low, "high": 2 ** 62}])
            yield batch.assign(windows=windows)

    return run


ANCHOR_TYPE = "vec_id long, label long, vector binary, windows array<struct<of: long, low: long, high: long>>"


def _best(index: DataFrame, books: list[np.ndarray], anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best vectors in each window of each anchor: anchor_id, of, high, vec_id, score, rank."""
    folder = scratch_path(index.sparkSession, "anchors")
    anchors.write.parquet(folder)
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return (index.mapInPandas(_search_rows(books, folder, same_label, most), "anchor_id long, of long, high long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives in order: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    ``embeddings`` has vec_id, embedding and label. An anchor's positives are the five other
    vectors of its label with the highest inner product; negatives have another label and
    score 80 to 100 percent of the positive. Rows with a null id, label or vector, or a null or
    non-finite component, take no part. Of rows that share a vec_id, the one with the lowest
    label and vector counts. Shorter vectors are filled up with zeros. Scores are exact while
    they stay below 2^53."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
            .groupBy("vec_id", "is_anchor").agg(F.min(F.struct("label", "embedding")).alias("v"))
            .select("vec_id", F.col("v.label").cast("long").alias("label"), F.col("v.embedding").alias("vector"), "is_anchor"))
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 2)
    whole = "vec_id long, label long, vector binary, is_anchor boolean"
    rows = stage(rows.mapInPandas(_whole_numbers(size), whole), "whole-vectors")
    count = rows.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * F.lit(count) <= SAMPLE_ROWS * 1_000_000
    sample = rows.where(drawn).limit(SAMPLE_ROWS).toPandas()
    centres = min(MOST_CENTRES, max(2, round((count / CELL_ROWS) ** 0.5)))
    vectors = _vectors(sample["vector"]) if len(sample) else np.zeros((1, size))
    books = [train_codebook(half, centres) for half in np.split(vectors, [size // 2], axis=1)]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    index = stage(rows.mapInPandas(_place(books), whole + ", cell int").repartitionByRange(tasks, "cell", "vec_id").drop("is_anchor"),
                  "vector-cells")
    anchors = rows.where("is_anchor").drop("is_anchor")
    positives = stage(_best(index, books, anchors.mapInPandas(_first_windows(sample), ANCHOR_TYPE), True, POSITIVES), "positives")
    low, whole_share = NEAREST_SHARE
    window = F.struct(F.col("vec_id").alias("of"), F.ceil(F.col("score") * low / whole_share).cast("long").alias("low"),
                      F.col("score").alias("high"))
    windows = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    negatives = _best(index, books, anchors.join(windows, "vec_id"), False, NEGATIVES)
    return negatives.select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                            F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
