"""Quality rules whose cutoffs carry a statistical guarantee.

A document's shares of symbols, shouting, repeated lines and repeated word windows
are each measured against a usual limit; the largest is its score. Documents whose
score lies above a cutoff are rejected. Cutoffs are chosen per stratum on labelled
documents: an exact binomial test must show that at most a given share of the good
ones is rejected. Candidates are tested from the most lenient on and the first
failure ends the search, so they need no correction among themselves; the confidence
is divided among the strata. A stratum is a language, or all languages together that
have too few labels to certify anything alone. If those have too few together, or a
language has no labels, all is kept that the base rules keep.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.staging import stage, unused_name
from immunolake.plans.sizing import broadcast_if_small
from immunolake.sources.tables import table_path

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_loud"]
COUNTS_TYPE = ", ".join(f"{c} long" for c in COUNTS)

# Each rule's share of a document, as numerator and denominator, and how often its usual limit goes into 1.
RULES = {"symbols": ("n_symbols", "word_chars", 10), "shouting": ("n_loud", "word_chars", 3),
         "repeated_lines": ("n_dup_lines", "n_lines", 3), "repeated_words": ("n_repeat_words", "n_words", 5)}
STEPS = 50  # candidate cutoffs, a fifth of the limits apart
FALSE_REJECTIONS = 0.02  # of the good documents of a stratum
ERROR = 0.05  # chance that any stratum exceeds that


def _repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def _count(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda letters: len(raw) - len(raw.translate(None, letters))
    return (len(words), len(text or "") - without(SPACES), without(SYMBOLS),
            len(lines) - len(set(lines)), _repeat_words(words), len(lines), without(CAPITALS))


def _count_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([_count(text) for text in batch], columns=COUNTS)


def text_counts(text: Column) -> Column:
    """Word, symbol, line and repetition counts of whole texts; all 0 for null."""
    return F.pandas_udf(_count_batches, COUNTS_TYPE)(text)


def base_failed(counts: Column) -> Column:
    """Under 50 words, or over half of them in repeated three-word windows."""
    return ((counts["n_words"] < 50)
            | (100 * counts["n_repeat_words"] > 50 * counts["n_words"]))


def _step(counts: Column) -> Column:
    """The score in steps, rounded up: a cutoff of k steps rejects what lies above k."""
    steps = [F.when(counts[whole] > 0, F.ceil(counts[part] * (5 * times) / counts[whole])).otherwise(0)
             for part, whole, times in RULES.values()]
    return F.least(F.greatest(*steps), F.lit(STEPS)).cast("int")


def at_most(rejected: int, good: int, share: float) -> float:
    """P(X <= rejected) for X binomial in ``good`` trials of chance ``share``."""
    if rejected >= good * share:
        return 1.0
    total, k = 0.0, rejected
    term = math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                    + k * math.log(share) + (good - k) * math.log1p(-share))
    while term > total * 1e-12 and k >= 0:  # terms shrink below the mean
        total += term
        term *= k / (good - k + 1) * (1 - share) / share
        k -= 1
    return min(total, 1.0)


def choose_cutoff(good: list[int], bad: list[int], share: float, error: float) -> int | None:
    """The certified cutoff that rejects most bad documents, the most lenient of equals.

    ``good`` and ``bad`` hold the number of labelled documents at each step."""
    best, caught, n = None, 0, sum(good)
    for cutoff in range(STEPS - 1, -1, -1):
        if at_most(sum(good[cutoff + 1:]), n, share) > error:
            break
        if (now := sum(bad[cutoff + 1:])) > caught:
            best, caught = cutoff, now
    return best


def fit_cutoffs(counted: DataFrame, labels: DataFrame,
                false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> dict[str, int]:
    """Cutoffs by language from ``counted`` (doc_id, lang, counts).

    ``labels`` has doc_id and quality, 1 for good; where a document has several,
    the best counts. Only histograms by language reach the driver."""
    labelled = (labels.where("doc_id is not null and quality is not null")
                .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    known = (counted.where(~base_failed(F.col("counts"))).join(broadcast_if_small(labelled), "doc_id")
             .select(F.coalesce("lang", F.lit("")).alias("lang"), "quality", _step(F.col("counts")).alias("step")))
    tallies: dict = {}
    for row in (known.groupBy("lang", "step")
                .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
                .toLocalIterator()):
        good, bad = tallies.setdefault(row.lang, ([0] * (STEPS + 1), [0] * (STEPS + 1)))
        good[row.step], bad[row.step] = row.good, row.bad
    error /= max(len(tallies), 1)
    strata: dict[str | None, list[str]] = {}  # the shared one is named by None, which no language is
    for lang, (good, _) in tallies.items():
        strata.setdefault(lang if at_most(0, sum(good), false_rejections) <= error else None, []).append(lang)
    cutoffs = {}
    for langs in strata.values():
        good, bad = ([sum(at) for at in zip(*(tallies[lang][i] for lang in langs))] for i in (0, 1))
        cutoff = choose_cutoff(good, bad, false_rejections, error)
        if cutoff is not None:
            cutoffs |= dict.fromkeys(langs, cutoff)
    return cutoffs


def kept(counts: Column, lang: Column, cutoffs: dict[str, int]) -> Column:
    """Whether a document passes the base rules and its language's cutoff."""
    if not cutoffs:
        return ~base_failed(counts)
    pairs = [F.lit(x) for pair in sorted(cutoffs.items()) for x in pair]
    cutoff = F.try_element_at(F.create_map(*pairs), F.coalesce(lang, F.lit("")))
    return ~base_failed(counts) & (_step(counts) <= F.coalesce(cutoff, F.lit(STEPS)))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed and kept.

    Null and empty texts have no words and fail. Repeated rows are judged each;
    rows without doc_id are judged too but never serve as labelled ones."""
    counted = stage(docs.select("doc_id", "lang", text_counts(F.col("text")).alias("counts")), "text-counts")
    counts = F.col("counts")
    return counted.select(
        "doc_id", *[f"counts.{c}" for c in COUNTS[:5]], base_failed(counts).alias("base_failed"),
        kept(counts, F.col("lang"), fit_cutoffs(counted, labels)).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    counted = stage(docs.select("doc_id", "lang", text_counts(F.col("text")).alias("counts")), "text-counts")
    cutoffs, name = fit_cutoffs(counted, labels), unused_name(docs, "counts")
    judged = docs.withColumn(name, text_counts(docs["text"]))
    return judged.where(kept(judged[name], judged["lang"], cutoffs)).drop(name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table against ``labels``."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                           spark.read.parquet(table_path(tables_dir, "labels")))
