"""Landed feed responses: validation, flattening, run reports and diffs.

A landed response is one ``feed_bodies`` row: the requested indicator, the
run it belongs to, fetch and landing times, HTTP status and the raw body.
Bodies can be several MB; they are spread over tasks and read once per job
(``sources.landed``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolake.functions.numeric import is_decimal_text, text_to_double, text_to_long
from immunolake.schemas import (
    BRONZE_WITH_EXTRA_SCHEMA,
    FEED_FIELDS,
    NUMERIC_FEED_FIELDS,
    QUARANTINE_FIELDS,
)
from immunolake.session import materialize
from immunolake.sources.landed import body_records, checked_bodies

VALID_VERDICTS = ["ok", "empty"]


def validate_feed_bodies(bodies: DataFrame) -> DataFrame:
    """Classify every response as ok, empty or invalid, with the first failing
    reason and its record count (NULL when invalid)."""
    return checked_bodies(bodies).select(
        "fetch_id", "run_id", "indicator_code", "verdict", "reason", "n_records")


def parse_envelopes(bodies: DataFrame, runs: DataFrame) -> DataFrame:
    """Flatten every ok response into one row per record.

    The 25 feed keys become text columns as written, unknown keys go to ``extra``;
    ``indicator_code`` is the requested code and ``ingestion_timestamp`` the start of
    the fetch's run.
    """
    started = runs.select("run_id", F.col("started_at").alias("ingestion_timestamp"))
    records = body_records(bodies.select("fetch_id", "run_id", "indicator_code", "http_status", "body"))
    return records.join(started, "run_id", "left").select(
        "fetch_id", "ordinal", *FEED_FIELDS, "extra", "indicator_code", "ingestion_timestamp")


def records_to_bronze(records: DataFrame, stamp: Column, *kept: str) -> DataFrame:
    """Map flattened records to bronze rows: numeric text converted, absent
    keys NULL. ``stamp`` gives the ingestion timestamp; columns ``kept`` stay beside them."""
    cols = []
    for f in BRONZE_WITH_EXTRA_SCHEMA.fieldNames():
        if f == "ingestion_timestamp":
            cols.append(stamp.cast("timestamp_ntz").alias(f))
        elif f in ("Id", "TimeDim"):
            cols.append(text_to_long(F.col(f)).alias(f))
        elif f in ("NumericValue", "Low", "High"):
            cols.append(text_to_value(F.col(f)).alias(f))
        else:
            cols.append(F.col(f).alias(f))
    return records.select(*cols, *kept)


def text_to_value(text: Column) -> Column:
    """A measurement's text to double: decimal numbers (numbers in the body
    or numeric strings) convert, anything else is NULL."""
    return text_to_double(text)


def bad_fields(fields: list[str] = QUARANTINE_FIELDS) -> Column:
    """Of a record, those of the fields that came as a JSON string which is not a number."""
    flags = [F.when(F.array_contains("text_fields", f) & ~is_decimal_text(F.col(f)), F.lit(f)) for f in fields]
    return F.filter(F.array(*flags), lambda f: f.isNotNull())


def bad_values(records: DataFrame) -> DataFrame:
    """One row per record and quarantine field whose text is not a number."""
    value = F.element_at(F.create_map(*[x for f in QUARANTINE_FIELDS for x in (F.lit(f), F.col(f))]), F.col("field"))
    return (records.withColumn("field", F.explode(bad_fields()))
            .select("fetch_id", "ordinal", "field", "indicator_code", value.alias("raw_value")))


def quarantined_records(bodies: DataFrame) -> DataFrame:
    """Records of ok responses whose Id, TimeDim or NumericValue is a JSON
    string that is not a decimal number: one row per record and field."""
    return bad_values(body_records(bodies, "text_fields", *QUARANTINE_FIELDS))


def record_type_drift(bodies: DataFrame) -> DataFrame:
    """Per ok response and numeric field: records giving it as a JSON string,
    and how many of those strings are not numbers."""
    records = body_records(bodies, "text_fields", *NUMERIC_FEED_FIELDS).withColumn("_bad", bad_fields(NUMERIC_FEED_FIELDS))
    return (records.select("fetch_id", "_bad", F.explode("text_fields").alias("field")).groupBy("fetch_id", "field")
            .agg(F.count("*").alias("n_text"), F.count_if(F.array_contains("_bad", F.col("field"))).alias("n_non_numeric")))


def extra_keys_profile(envelopes: DataFrame, bodies: DataFrame) -> DataFrame:
    """Keys outside the feed fields, per requested indicator: records and
    responses carrying them and the first fetch that did."""
    fetched = bodies.select("fetch_id", "fetched_at")
    keys = envelopes.select("fetch_id", "indicator_code",
                            F.explode(F.map_keys("extra")).alias("field"))
    return keys.join(fetched, "fetch_id", "left").groupBy("indicator_code", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("fetch_id").alias("n_bodies"),
        F.min("fetched_at").alias("first_fetched"))


# --- runs ---------------------------------------------------------------------------------

def _requested(runs: DataFrame) -> DataFrame:
    """One row per run and position in its requested list."""
    return runs.select("run_id", F.posexplode("indicators").alias("pos", "indicator_code")
                       ).withColumn("pos", F.col("pos").cast("int"))


def _good_codes(checked: DataFrame) -> DataFrame:
    """(run_id, indicator_code) pairs that have an ok or empty response."""
    return checked.where(F.col("verdict").isin(*VALID_VERDICTS)).select(
        "run_id", "indicator_code").distinct()


def ingest_counts(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Records fetched per requested indicator of each run, zero included.

    ``fetched`` says whether the run has any response for the code;
    ``n_records`` comes from its latest ok or empty response (0 for empty),
    NULL when the run has none or only invalid ones.
    """
    return counts_of_checked(runs, checked_bodies(bodies))


def counts_of_checked(runs: DataFrame, checked: DataFrame) -> DataFrame:
    """``ingest_counts`` of responses that have been read before."""
    fetched = checked.select("run_id", "indicator_code").distinct().withColumn(
        "_fetched", F.lit(True))
    latest = checked.where(F.col("verdict").isin(*VALID_VERDICTS)).groupBy(
        "run_id", "indicator_code").agg(F.max_by("n_records", "fetch_id").alias("n_records"))
    req = _requested(runs)
    j = req.join(fetched, ["run_id", "indicator_code"], "left").join(
        latest, ["run_id", "indicator_code"], "left")
    return j.select("run_id", "pos", "indicator_code",
                    F.coalesce(F.col("_fetched"), F.lit(False)).alias("fetched"), "n_records")


def applicable_runs(runs: DataFrame, checked: DataFrame) -> DataFrame:
    """Runs whose every requested code has an ok or empty response of the run.

    Columns: run_id, applicable.
    """
    req = _requested(runs)
    good = _good_codes(checked).withColumn("_good", F.lit(True))
    return req.join(good, ["run_id", "indicator_code"], "left").groupBy("run_id").agg(
        F.min(F.coalesce(F.col("_good"), F.lit(False))).alias("_all")
    ).join(runs.select("run_id"), "run_id", "right").select(
        "run_id", F.coalesce(F.col("_all"), F.lit(True)).alias("applicable"))


def ingest_run_report(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per run: requested, fetched, valid, empty and invalid responses,
    records, duration, and whether the run may be applied."""
    checked = validate_feed_bodies(bodies)
    per_run = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetched"),
        F.count(F.when(F.col("verdict") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("verdict") == "empty", 1)).alias("n_empty"),
        F.count(F.when(F.col("verdict") == "invalid", 1)).alias("n_invalid"),
        F.sum(F.when(F.col("verdict") == "ok", F.col("n_records"))).alias("_records"))
    duration = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / 1e6
    r = runs.join(per_run, "run_id", "left").join(applicable_runs(runs, checked), "run_id")
    zero = F.lit(0).cast("bigint")
    return r.select(
        "run_id", "status", F.size("indicators").cast("bigint").alias("n_requested"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_fetched", "n_ok", "n_empty",
                                                        "n_invalid"]],
        F.coalesce(F.col("_records"), zero).alias("n_records"),
        duration.alias("duration_seconds"), "applicable")


def resume_stopped_runs(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Requested codes of stopped or failed runs still lacking a good
    response, in fetch order; refetching starts at the first of them."""
    unfinished = runs.where(F.col("status").isin("stopped", "failed"))
    good = _good_codes(validate_feed_bodies(bodies))
    return _requested(unfinished).join(good, ["run_id", "indicator_code"], "left_anti").select(
        "run_id", "pos", "indicator_code").orderBy("run_id", "pos")


# --- landing order ------------------------------------------------------------------------

# The log is cut into tiles of about this many responses, and into so many at least.
TILE_RESPONSES = 1_000_000
FEWEST_TILES = 128


def _earlier_below(keys: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, the total weight of rows with a smaller key and a later time.

    Rows are taken from the latest time on; blocks of twice the width each turn
    add what their first half holds below the keys of their second half."""
    order = np.lexsort((-keys, -times))
    rank, weight = np.unique(keys[order], return_inverse=True)[1], weights[order]
    place, total, width = np.arange(len(order)), np.zeros(len(order), np.int64), 1
    while width < len(order):
        block, second = place // (2 * width), place // width % 2 == 1
        at = block * len(order) + rank
        first = np.flatnonzero(~second)
        first = first[np.argsort(at[first], kind="stable")]
        below = np.concatenate([[0], np.cumsum(weight[first])])
        ends = np.searchsorted(at[first], at[second])
        starts = np.searchsorted(at[first], block[second] * len(order))
        total[second] += below[ends] - below[starts]
        width *= 2
    out = np.empty_like(total)
    out[order] = total
    return out


def late_landings(bodies: DataFrame, tiles: int | None = None) -> DataFrame:
    """Responses overtaken by responses that were fetched after them but
    landed first (smaller fetch_id, the landing order).

    The log is cut into tiles of about equal size by fetch_id and again by fetch
    time. Whole tiles before and above a response are counted from a table of
    ``tiles`` x ``tiles`` numbers; only rows that share one of its two tiles are
    compared, and those of one fetch time count as one. No pairs are made.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    meta = bodies.select("fetch_id", F.timestamp_diff("MICROSECOND", epoch, F.col("fetched_at")).alias("at"))
    tiles = tiles or max(FEWEST_TILES, meta.count() // TILE_RESPONSES)
    shares, accuracy = [i / tiles for i in range(1, tiles)], 100 * tiles
    cuts = meta.agg(*[F.percentile_approx(c, shares, accuracy) for c in ("fetch_id", "at")]).first()
    id_cuts, time_cuts = (np.array(sorted(set(c or [])), np.int64) for c in cuts)

    @F.pandas_udf("int")
    def id_tile(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(id_cuts, ids, "right"))

    @F.pandas_udf("int")
    def time_tile(times: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(time_cuts, times, "right"))

    placed = meta.withColumn("id_tile", id_tile("fetch_id")).withColumn("time_tile", time_tile("at"))
    cells = placed.groupBy("id_tile", "time_tile", "at").agg(F.count("*").alias("n"))
    grid = np.zeros((tiles + 1, tiles + 1), np.int64)  # whole tiles before, above
    for r in cells.groupBy("id_tile", "time_tile").agg(F.sum("n").alias("n")).toLocalIterator():
        grid[r.id_tile + 1:, :r.time_tile] += r.n

    def within_ids(rows: pd.DataFrame) -> pd.DataFrame:
        ids, times = rows["fetch_id"].to_numpy(), rows["at"].to_numpy()
        return rows[["fetch_id", "id_tile", "at"]].assign(inside=_earlier_below(ids, times, np.ones_like(ids)))

    def within_times(rows: pd.DataFrame) -> pd.DataFrame:
        before = _earlier_below(*(rows[c].to_numpy(np.int64) for c in ("id_tile", "at", "n")))
        return rows[["id_tile", "at"]].assign(before=before + grid[rows["id_tile"], rows["time_tile"]])

    inside = placed.groupBy("id_tile").applyInPandas(within_ids, "fetch_id long, id_tile int, at long, inside long")
    before = cells.groupBy("time_tile").applyInPandas(within_times, "id_tile int, at long, before long")
    counts = inside.join(before, ["id_tile", "at"]).select(
        "fetch_id", (F.col("inside") + F.col("before")).alias("n_overtaken")).where("n_overtaken > 0")
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")) / 1e6
    return bodies.join(counts, "fetch_id").select(
        "fetch_id", "indicator_code", "fetched_at", "landed_at", "n_overtaken",
        delay.alias("delay_seconds"))


# --- diffs --------------------------------------------------------------------------------

def latest_valid_bodies(bodies: DataFrame) -> DataFrame:
    """Per indicator, the newest ok or empty response (latest fetched_at, then
    larger fetch_id). Columns: indicator_code, fetch_id."""
    checked = checked_bodies(bodies).where(F.col("verdict").isin(*VALID_VERDICTS))
    return checked.groupBy("indicator_code").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def integer_id(text: Column) -> Column:
    """Record Id text that is an integer, as bigint; NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def value_token(value: Column) -> Column:
    """A measurement as a comparable token: NULL and NaN are values, numbers
    compare as numbers."""
    return (F.when(value.isNull(), F.lit("null")).when(F.isnan(value), F.lit("nan"))
            .otherwise(F.format_string("%.17g", value)))


def feed_diff(bronze: DataFrame, bodies: DataFrame) -> DataFrame:
    """What each indicator's newest valid response would change in bronze:
    added, removed, changed and unchanged record Ids.

    The newest valid responses are found from small columns; only their records are then read.
    """
    chosen = materialize(latest_valid_bodies(bodies))
    new = body_records(bodies.join(chosen.select("fetch_id"), "fetch_id", "left_semi"), "Id", "NumericValue").select(
        "indicator_code", integer_id(F.col("Id")).alias("Id"), value_token(text_to_value(F.col("NumericValue"))).alias("_tok")
    ).where(F.col("Id").isNotNull()).groupBy("indicator_code", "Id").agg(
        F.array_sort(F.collect_set("_tok")).alias("_new"))
    old = bronze.join(chosen.select("indicator_code"), "indicator_code").select(
        "indicator_code", "Id", value_token(F.col("NumericValue")).alias("_tok")
    ).groupBy("indicator_code", "Id").agg(F.array_sort(F.collect_set("_tok")).alias("_old"))
    both = new.join(old, ["indicator_code", "Id"], "full")
    status = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.col("_old") != F.col("_new"), "changed").otherwise("unchanged"))
    counts = both.groupBy("indicator_code").agg(*[
        F.count(F.when(status == s, 1)).alias(f"n_{s}")
        for s in ["added", "removed", "changed", "unchanged"]])
    return chosen.select("indicator_code", "fetch_id").join(counts, "indicator_code", "left").select(
        "indicator_code", "fetch_id",
        *[F.coalesce(F.col(f"n_{s}"), F.lit(0).cast("bigint")).alias(f"n_{s}")
          for s in ["added", "removed", "changed", "unchanged"]])
