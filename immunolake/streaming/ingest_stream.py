"""Streaming ingest: apply each landed response to bronze as it arrives.

Responses stream in landing order. Per indicator, the newest fetch (latest
``fetched_at``, then larger ``fetch_id``) among valid responses wins; a
response that lands late never replaces a newer fetch that was already
applied. Bronze is a snapshot table. Which fetch each indicator holds, and the last
micro-batch applied, are part of the same snapshot as its rows, so a batch that is
replayed after a stop finds either all of its work done or none of it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immunolake.operators.feeds import VALID_VERDICTS
from immunolake.plans.ingest import split_records
from immunolake.session import scratch_path
from immunolake.sources.landed import read_once
from immunolake.sources.snapshots import SnapshotTable
from immunolake.streaming.landed_counts import read_landed_bodies


class StreamIngest:
    """foreachBatch handler applying landed responses to bronze.

    Invalid responses and records with non-numeric text go to ``quarantine_path``, by fetch_id:
    for a response, ordinal and field are null and the reason says what is wrong with it."""

    def __init__(self, bronze: SnapshotTable, quarantine_path: str, stream: str):
        self.bronze, self.quarantine_path, self.stream = bronze, quarantine_path, stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        base = self.bronze.snapshot()
        done, held = base.about.get("batches", {}), base.about.get("fetches", {})
        if done.get(self.stream, -1) >= batch_id:
            return  # this batch was applied before the stream stopped
        batch = batch.select("fetch_id", "indicator_code", "fetched_at", "http_status", "body")
        checked, records = read_once(batch, scratch_path(batch.sparkSession, "feed-records"))
        newest = checked.where(F.col("verdict").isin(*VALID_VERDICTS) & F.col("only_objects")).groupBy("indicator_code").agg(
            F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
        # One row an indicator of this batch.
        found = {r.indicator_code: (r.newest.fetched_at.isoformat(), r.newest.fetch_id) for r in newest.toLocalIterator()}
        wins = {code: new for code, new in found.items() if code not in held or self._later(new, held[code])}
        applied = records.join(self._frame(batch, wins), "fetch_id")
        rows, bad = split_records(applied, F.col("fetched_at"))
        invalid = checked.where("reason is not null or not only_objects").select(
            "fetch_id", F.lit(None).cast("int").alias("ordinal"), F.lit(None).cast("string").alias("field"),
            F.coalesce("reason", F.lit("not_objects")).alias("reason"), "indicator_code", F.lit(None).cast("string").alias("raw_value"))
        bad.unionByName(invalid).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("fetch_id").parquet(self.quarantine_path)
        about = {"batches": done | {self.stream: batch_id}, "fetches": held | wins}
        self.bronze.replace(rows, emptied=set(wins), about=about, base=base)

    @staticmethod
    def _later(new: tuple, old: list) -> bool:
        at = datetime.datetime.fromisoformat
        return (at(new[0]), new[1]) > (at(old[0]), old[1])

    @staticmethod
    def _frame(batch: DataFrame, wins: dict[str, tuple]) -> DataFrame:
        return batch.sparkSession.createDataFrame([(fetch_id,) for _, fetch_id in wins.values()], "fetch_id long")


def start_stream_ingest(bronze: SnapshotTable, landing_dir: str, work_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the streaming ingest over a landing folder.

    ``work_dir`` holds the query's checkpoint and the quarantine; reuse it to restart
    where the last run stopped."""
    root = work_dir.rstrip("/")
    handler = StreamIngest(bronze, f"{root}/quarantine", root)
    writer = (read_landed_bodies(bronze.spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{root}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
