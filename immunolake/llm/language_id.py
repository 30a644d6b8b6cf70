"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes from both ends and labels every position with a
language; a document's probabilities are the mean over all its positions. It is
trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.sources.tables import table_path

HIDDEN = 6
WINDOW = 64  # bytes read in one go; every byte of a text lies in one window
TRAINING_DOCUMENTS = 2000  # most documents fitted, shared evenly among languages
STEPS, BATCH, RATE = 250, 192, 0.03


def _run(inputs: np.ndarray, recurrent: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (time, HIDDEN, windows) of a gated recurrent unit from a zero state."""
    h = np.zeros((HIDDEN, windows.shape[1]), np.float32)
    states = np.empty((len(windows), *h.shape), np.float32)
    half = np.repeat(np.float32([0.5, 1]), [2 * HIDDEN, HIDDEN])[:, None]  # sigmoid(x) = (1 + tanh(x / 2)) / 2
    inputs, recurrent = inputs * half, recurrent * half
    for t, letters in enumerate(windows):
        given, own = inputs.take(letters, axis=1, mode="clip"), recurrent @ h
        gates = given[:2 * HIDDEN]
        gates += own[:2 * HIDDEN]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        keep, reset, new = gates[:HIDDEN], gates[HIDDEN:], given[2 * HIDDEN:]
        new += reset * own[2 * HIDDEN:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((h, keep, reset, new, own[2 * HIDDEN:]))
        h = np.subtract(h, new, out=states[t])
        h *= keep
        h += new
    return states


def _backward(recurrent: np.ndarray, windows: np.ndarray, trace: list, errors: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of the states."""
    to_inputs, to_recurrent = np.zeros((3 * HIDDEN, 256), np.float32), np.zeros_like(recurrent)
    letters = np.arange(256)
    after = np.zeros_like(errors[0])
    for t in range(len(windows) - 1, -1, -1):
        h, keep, reset, new, own = trace[t]
        error = errors[t] + after
        d_new = error * (1 - keep) * (1 - new * new)
        d_keep, d_reset = error * (h - new) * keep * (1 - keep), d_new * own * reset * (1 - reset)
        given, through = np.concatenate([d_keep, d_reset, d_new]), np.concatenate([d_keep, d_reset, d_new * reset])
        to_inputs += given @ (windows[t][:, None] == letters).astype(np.float32)
        to_recurrent += through @ h.T
        after = error * keep + recurrent.T @ through
    return to_inputs, to_recurrent


@dataclass
class ByteNetwork:
    """Weights: (inputs, recurrent) of each direction, then the labelling layer and its bias."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, windows: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (time, language, windows) and the states behind them."""
        ahead, ahead_own, back, back_own, label, bias = self.weights
        states = np.concatenate([_run(ahead, ahead_own, windows, traces[0]),
                                 _run(back, back_own, windows[::-1], traces[1])[::-1]], axis=1)
        scores = label @ states + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True), states

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        traces: tuple[list, list] = ([], [])
        chances, states = self.positions(windows, traces)
        chances[:, labels, np.arange(len(labels))] -= 1
        chances /= windows.size
        errors = self.weights[4].T @ chances
        return [*_backward(self.weights[1], windows, traces[0], errors[:, :HIDDEN]),
                *_backward(self.weights[3], windows[::-1], traces[1], errors[::-1, HIDDEN:]),
                np.einsum("tln,thn->lh", chances, states), chances.sum(axis=(0, 2))[:, None]]

    def documents(self, texts: list[bytes], at_once: int = 2048) -> np.ndarray:
        """Mean probabilities over all bytes of each text; texts must not be empty."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        letters = np.frombuffer(b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist())), np.uint8)
        windows, owner = letters.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)
        first = np.cumsum(counts) - counts  # window of each text
        used = np.minimum(WINDOW, np.repeat(sizes + first * WINDOW, counts) - np.arange(len(windows)) * WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), at_once):
            part = slice(i, i + at_once)
            chances, _ = self.positions(np.ascontiguousarray(windows[part].T))
            chances *= (np.arange(WINDOW)[:, None] < used[part])[:, None]
            np.add.at(total, owner[part], chances.sum(axis=0).T)
        return total / sizes[:, None]


def train(texts: list[bytes], languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit a network to whole labelled texts, in windows drawn evenly from all languages."""
    random, names = np.random.default_rng(seed), sorted(set(languages))
    shapes = [(3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN)] * 2 + [(len(names), 2 * HIDDEN), (len(names), 1)]
    network = ByteNetwork(names, [random.normal(0, 0.3, s).astype(np.float32) for s in shapes])
    windows = [np.frombuffer(t.ljust(-(-len(t) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW) for t in texts]
    by_language = [np.concatenate([w for w, l in zip(windows, languages) if l == name]) for name in names]
    means, squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        labels = random.integers(0, len(names), BATCH)
        drawn = np.stack([by_language[l][random.integers(len(by_language[l]))] for l in labels])
        rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, g, m, s in zip(network.weights, network.gradients(np.ascontiguousarray(drawn.T), labels), means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return network


def fit(labelled: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """Train on a bounded sample of ``labelled`` (text, lang), chosen by a hash of the text."""
    known = labelled.where("lang is not null and length(text) > 0")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most_documents / len(sizes) / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = known.where(place <= share[F.col("lang")]).select("text", "lang").limit(2 * most_documents).collect()
    return train([r.text.encode() for r in sample], [r.lang for r in sample]) if sample else None


def identified(text: Column, network: ByteNetwork | None) -> Column:
    """lang_pred and score of whole texts: ``und`` and 0 for null ones and those without letters."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=range(len(batch)))
            known = [i for i, t in enumerate(batch) if network and t and any(map(str.isalpha, t))]
            for start in range(0, len(known), 500):
                rows = known[start:start + 500]
                chances = network.documents([batch.iloc[i].encode() for i in rows])
                out.loc[rows, "lang_pred"] = np.array(network.languages, object)[chances.argmax(axis=1)]
                out.loc[rows, "score"] = chances.max(axis=1).clip(0, 1)
            yield out

    return F.pandas_udf(run, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out of the training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = fit(docs.where(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
