"""Document fingerprints that keep a fixed share of all shingles, in DataFrame functions alone.

The sketch of a text holds the hashes of its five-word shingles that lie below a fixed
fraction of the range. It grows with the text, so the share of a short document that a
very long one holds can be told from their sketches, and the sketch of two texts together
is the union of theirs. Short texts have few hashes below the threshold; they keep their
lowest ones beyond it too, ``LEAST`` in all. Two sketches are compared below the limit up
to which both are whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolake.llm.staging import unused_name

SHINGLE_WORDS = 5
FRACTION = 1 / 8
THRESHOLD = int(2 ** 64 * FRACTION) - 2 ** 63  # hashes are signed
LEAST = 16
BLANKS = " \t\n\v\f\r"


def _kept(hashes: Column) -> Column:
    """The hashes below the threshold, or the lowest few if those are more; each once, in order."""
    ordered = lambda found: F.array_sort(F.array_distinct(found))
    below = ordered(F.filter(hashes, lambda h: h < THRESHOLD))
    return F.when(F.size(below) >= LEAST, below).otherwise(F.slice(ordered(hashes), 1, LEAST))


def with_sketch(texts: DataFrame, text: str, sketch: str) -> DataFrame:
    """``texts`` with the sketch of the column ``text``, an array of hashes, as a new column.

    Letters count as lower case. A text under five words is one shingle; null and
    blank texts have an empty sketch."""
    bare = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(BLANKS))
    split, hashed = unused_name(texts, "words"), unused_name(texts, "hashes")
    words = F.col(split)
    places = F.when(words[0] != "", F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))))
    hashes = F.transform(F.coalesce(places, F.array().cast("array<int>")),
                         lambda i: F.xxhash64(*[F.get(words, i + at) for at in range(SHINGLE_WORDS)]))
    return (texts.withColumn(split, F.split(bare, r"[\x20\x09-\x0D]+")).withColumn(hashed, hashes)
            .withColumn(sketch, _kept(F.col(hashed))).drop(split, hashed))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return _kept(F.array_union(a, b))


def _limit(sketch: Column) -> Column:
    """The hash up to which a sketch has all of its text."""
    last = F.greatest(F.element_at(sketch, -1), F.lit(THRESHOLD - 1))
    return F.when(F.size(sketch) >= LEAST, last).otherwise(F.lit(2 ** 63 - 1))


def containment(a: Column, b: Column) -> Column:
    """The share of the shingles of ``a`` that ``b`` has too, 0 to 1.

    Every text holds an empty one. Where a short text has no hash that can be compared, it is 0."""
    limit = F.least(_limit(a), _limit(b))
    of_a, shared = (F.size(F.filter(x, lambda h: h <= limit)) for x in (a, F.array_intersect(a, b)))
    return F.when(F.size(a) == 0, 1.0).when(of_a == 0, 0.0).otherwise(shared / of_a)


def likeness(a: Column, b: Column) -> Column:
    """The greater share that one text holds of the other; 0 if only one is empty."""
    return F.when((F.size(a) == 0) != (F.size(b) == 0), 0.0).otherwise(F.greatest(containment(a, b), containment(b, a)))


def as_text(sketch: Column) -> Column:
    """Sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
