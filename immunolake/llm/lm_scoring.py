"""Language-model scores of documents by context-tree weighting.

A byte is eight binary decisions. Each decision is predicted from the bytes before
it at every depth, from no context to ``DEPTH`` bytes, with Krichevsky-Trofimov
estimates; context-tree weighting mixes the depths by how well each would have
coded the training texts. Counts are gathered from all training documents, keyed by
context. The tree is kept as a table in shards, each with all that lies below some
contexts of two bytes; tasks look up the contexts of their texts shard by shard, so
the table may outgrow the memory of any of them.

A plain word-frequency score stands beside it. Frequent words, which are few by
definition, are looked up in each task; the others are joined with their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.staging import stage
from immunolake.session import scratch_path
from immunolake.sources.files import filesystem
from immunolake.sources.tables import table_path

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b""  # counted once a document; no word is empty
FREQUENT = 50_000  # words with at least this part of all tokens: so many at most
KEPT_WORDS = 500_000  # distinct words that a task counts before it passes them on
CHUNK_BYTES = 1_000_000
DEPTH = 5  # bytes of context; with the byte after them they fit a 64-bit key up to 7
SHARDS = 256
MERGED_KEYS = 4_000_000  # keys that a task gathers before it merges equal ones
HALF = np.log(0.5)


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one key, and where each text starts.

    A key holds the context from its last byte back, then the byte itself, so that
    contexts with the same end have neighbouring keys. Texts begin after zero bytes
    and end with a zero byte, which is predicted too."""
    raw = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), np.uint8)
    starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts[:-1])])
    size = len(raw) - DEPTH
    codes = np.zeros(size, np.uint64)
    for at in [*range(DEPTH - 1, -1, -1), DEPTH]:
        codes <<= np.uint64(8)
        codes |= raw[at:at + size]
    inside = np.ones(size, bool)  # not the zeros before the next text
    inside[(starts[1:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return codes[inside], starts - DEPTH * np.arange(len(texts))


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _words(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER).split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (hash, n in training, n) of words."""
    trained, tokens = Counter(), Counter()

    def counted() -> pd.DataFrame:
        words = list(tokens)
        out = pd.DataFrame({"item": _hashes(words), "trained": [trained[w] for w in words],
                            "n": [tokens[w] for w in words]})
        trained.clear()
        tokens.clear()
        return out

    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"]):
            words = _words((text or "").encode())
            tokens.update(words)
            if not held_out:
                trained.update(words)
            if len(tokens) > KEPT_WORDS:
                yield counted()
    yield counted()


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As ``_summed``, but holding little more than the distinct keys at any time."""
    held, size, most = [], 0, MERGED_KEYS
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > most:
            held = [_summed(held)]
            size = len(held[0][0])
            most = size + MERGED_KEYS
    return _summed(held)


def _text_keys(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all texts with their number in training: 0 for those of held-out texts."""
    for batch in batches:
        for held_out, rows in batch.groupby("held_out"):
            for chunk in _chunks([(t or "").encode() for t in rows["text"]]):
                keys = np.sort(_codes(chunk)[0])
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                yield keys[first], np.diff(first, append=len(keys)) * (not held_out)


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row a shard: its keys, as steps from one to the next, and their counts."""
    parts = _text_keys(batches)
    for part in parts:
        keys, counts = _merged([part, *parts])
        shards = (keys >> np.uint64(8 * (DEPTH - 1))) * np.uint64(40503) % np.uint64(65521) % np.uint64(SHARDS)
        order = np.argsort(shards, kind="stable")
        ends = np.searchsorted(shards[order], np.arange(SHARDS + 1))
        rows = [(shard, np.diff(keys[at], prepend=np.uint64(0)).tobytes(), counts[at].tobytes())
                for shard in range(SHARDS) if len(at := order[ends[shard]:ends[shard + 1]])]
        yield pd.DataFrame(rows, columns=["shard", "keys", "counts"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps up."""
    up = x + 8
    return ((up - 0.5) * np.log(up) - up + 0.9189385332046727 + 1 / (12 * up) - 1 / (360 * up ** 3)
            - np.log(np.prod([x + i for i in range(8)], axis=0)))


def _coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives all decisions of a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _top_nodes(keys: np.ndarray, k: int) -> np.ndarray:
    """The last byte of the context and the ``k`` bits decided so far, as one number below 2^16."""
    last, byte = (keys >> np.uint64(8 * DEPTH)).astype(np.int64), (keys & np.uint64(255)).astype(np.int64)
    return last << 8 | 1 << k | byte >> (8 - k)


def weigh_contexts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Chances of the eight decisions of each key, mixed over depths from two bytes on,
    and what the contexts of one byte need: log probability below, zeros and ones by node.

    From the deepest contexts up, a node's weight for its own estimate is the
    share of its half in the probability of what it has seen."""
    chances, top = np.empty((8, len(keys)), np.float32), []
    context, byte = keys >> np.uint64(8), keys & np.uint64(255)
    for k in range(8):
        bit = (byte >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
        chance = below = first = None
        for depth in range(DEPTH, 1, -1):
            nodes = (context >> np.uint64(8 * (DEPTH - depth)) << np.uint64(k)) | (byte >> np.uint64(8 - k))
            _, start, at = np.unique(nodes, return_index=True, return_inverse=True)
            ones, seen = np.bincount(at, counts * bit), np.bincount(at, counts)
            own = _coded(seen - ones, ones)
            estimate = (np.where(bit, ones[at], (seen - ones)[at]) + 0.5) / (seen[at] + 1)
            if below is None:
                chance, below = estimate, own
            else:
                total = np.logaddexp(HALF + own, HALF + np.bincount(at[first], below))
                stop = np.exp(HALF + own - total)[at]
                chance, below = stop * estimate + (1 - stop) * chance, total
            first = start
        chances[k] = chance
        top.append(pd.DataFrame({"node": _top_nodes(keys[first], k), "below": below, "zeros": seen - ones, "ones": ones}))
    return chances, pd.concat(top).groupby("node", as_index=False).sum()


def _weigh_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, parts in groupby(rows, key=lambda row: row.shard):
        keys, counts = _merged((np.cumsum(np.frombuffer(p.keys, np.uint64), dtype=np.uint64),
                                np.frombuffer(p.counts, np.int64)) for p in parts)
        chances, top = weigh_contexts(keys, counts)
        yield pd.DataFrame({"keys": [keys.tobytes()], "chances": [chances.tobytes()], "top": [top.to_dict("records")]})


def weigh_top(top: pd.DataFrame) -> np.ndarray:
    """For each node of one byte of context: the chance of a one by the contexts of one
    and no byte, times their weight, the same for a zero, and the weight of deeper contexts."""
    below, zeros, ones = np.zeros((3, 256, 256))
    for table, column in ((below, "below"), (zeros, "zeros"), (ones, "ones")):
        table.ravel()[top["node"].to_numpy(np.int64)] = top[column]
    own = HALF + _coded(zeros, ones)
    total = np.logaddexp(own, HALF + below)
    all_zeros, all_ones = zeros.sum(axis=0), ones.sum(axis=0)
    own_root = HALF + _coded(all_zeros, all_ones)
    stop_root = np.exp(own_root - np.logaddexp(own_root, HALF + total.sum(axis=0)))
    stop = np.exp(own - total)
    mixed = lambda part, whole: (stop_root * (whole + 0.5) / (all_zeros + all_ones + 1)
                                 + (1 - stop_root) * stop * (part + 0.5) / (zeros + ones + 1))
    return np.stack([mixed(zeros, all_zeros), mixed(ones, all_ones), (1 - stop_root) * (1 - stop)]).reshape(3, -1)


def key_scores(keys: np.ndarray, chances: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 P(byte | context) of each key."""
    logs = np.zeros(len(keys))
    for k in range(8):
        node, bit = _top_nodes(keys, k), (keys >> np.uint64(7 - k) & np.uint64(1)).astype(np.int64)
        logs += np.log10(top[bit, node] + top[2, node] * chances[k])
    return logs


def _finish_shards(top):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, chances in zip(batch["keys"], batch["chances"]):
                keys = np.frombuffer(packed, np.uint64)
                logs = key_scores(keys, np.frombuffer(chances, np.float32).reshape(8, -1), top)
                yield pd.DataFrame({"keys": [packed], "logs": [logs.astype(np.float32).tobytes()]})

    return run


def build_tree(texts: DataFrame) -> str:
    """Count and weigh the contexts of all ``texts`` (text, held_out); the folder of the shards.

    Contexts of held-out texts are in the table too, with what training says of them."""
    spark = texts.sparkSession
    weighed = stage(texts.select("text", "held_out").mapInPandas(_count_contexts, "shard int, keys binary, counts binary")
                    .repartition("shard").sortWithinPartitions("shard")
                    .mapInPandas(_weigh_shards, "keys binary, chances binary, "
                                 "top array<struct<node: long, below: double, zeros: double, ones: double>>"), "weighed-contexts")
    top = (weighed.select(F.explode("top").alias("t")).groupBy("t.node")
           .agg(*[F.sum(f"t.{c}").alias(c) for c in ("below", "zeros", "ones")]).toPandas())
    folder = scratch_path(spark, "context-tree")
    (weighed.select("keys", "chances").mapInPandas(_finish_shards(weigh_top(top)), "keys binary, logs binary")
     .write.parquet(folder))
    return folder


def _shards(folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys in order and their scores, one shard at a time."""
    from pyarrow import fs, parquet

    store, path = filesystem(folder)
    for file in store.get_file_info(fs.FileSelector(path)):
        if file.base_name.startswith("part-"):
            with store.open_input_file(file.path) as source:
                for row in parquet.ParquetFile(source).iter_batches(batch_size=1):
                    yield (np.frombuffer(row["keys"][0].as_buffer(), np.uint64),
                           np.frombuffer(row["logs"][0].as_buffer(), np.float32))


def text_scores(texts: list[bytes], folder: str) -> np.ndarray:
    """log10 probability of each text with its end, by the tree in ``folder``."""
    chunks = []
    for chunk in _chunks(texts):
        codes, starts = _codes(chunk)
        keys, at = np.unique(codes, return_inverse=True)
        chunks.append((keys, at.astype(np.int32), starts))
    if not chunks:
        return np.zeros(0)
    wanted = np.concatenate([keys for keys, *_ in chunks])
    wanted.sort()  # in place, as these arrays are the largest of a task
    wanted = wanted[np.append(True, wanted[1:] != wanted[:-1])]
    chunks = [(np.searchsorted(wanted, keys).astype(np.int32), at, starts) for keys, at, starts in chunks]
    logs = np.zeros(len(wanted), np.float32)
    for keys, values in _shards(folder):
        at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        found = wanted[at] == keys
        logs[at[found]] = values[found]
    return np.concatenate([np.add.reduceat(logs[places][at], starts, dtype=np.float64) for places, at, starts in chunks])


def _score(folder, frequent):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        row, known = TaskContext.get().partitionId() << 33, frequent.value
        for batch in batches:
            texts, rows = [(t or "").encode() for t in batch.pop("text")], []
            scores = text_scores(texts, folder)  # first, while the task holds little else
            for text in texts:
                counts = Counter(_words(text))
                words = list(counts)
                hashes = _hashes(words)
                times = np.fromiter(counts.values(), np.int64, len(words))
                at = np.minimum(np.searchsorted(known[0], hashes), len(known[0]) - 1)
                found = known[0][at] == hashes
                trained = known[1][at[found]]
                rows.append((int(times.sum()), int(times[found][trained > 0].sum()),
                             float(times[found] @ np.log10(trained + 0.5)), hashes[~found], times[~found]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "words", "times"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"), held_out=batch["held_out"],
                             row=np.arange(row, row + len(out)), score=scores)
            row += len(out)

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents that are not ``held_out``. Null texts count
    as empty: their one token is the end. Repeated rows are scored each; without
    training documents all bytes are equally likely."""
    context = docs.sparkSession.sparkContext
    read = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = stage(read.select("text", "held_out").mapInPandas(_count_words, "item long, trained long, n long")
                  .groupBy("item").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")), "word-counts")
    total = words.agg(*[F.coalesce(c, F.lit(0)) for c in (F.sum("n"), F.sum("trained"), F.count_if(F.col("trained") > 0))]).first()
    common = words.where(F.col("n") * FREQUENT >= total[0]).select("item", "trained").toPandas().sort_values("item")
    frequent = context.broadcast((np.append(common["item"].to_numpy(np.int64), 2 ** 63 - 1),
                                  np.append(common["trained"].to_numpy(np.int64), 0)))
    scored = stage(read.mapInPandas(_score(build_tree(read), frequent), "row long, doc_id long, held_out boolean, n_tokens long, "
                   "n_known long, logs double, words array<long>, times array<long>, score double"), "document-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("item"), F.col("w.times").alias("times"))
            .join(words.select("item", "trained"), "item").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.col("trained") + 0.5)).alias("rare_logs"),
                 F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    share = float(np.log10(total[1] + 0.5 * (total[2] + 1)))
    return scored.drop("words", "times").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total[1]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
