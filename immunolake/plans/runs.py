"""Ingest runs published one after another, each together with the fact that belongs to it.

A snapshot of bronze notes the layers of the fact built from it. Both change in the same
commit, so readers never see new bronze beside an old fact. A run that changes nothing the
fact is made of keeps the fact as it is; any other renews the cells of the fact that its
indicators have a part in. The last run can be taken back.

What the runs change is worked out for all of them together, so the number of Spark jobs does
not grow with the number of runs: a bronze row counts from the run that brought it until the
run that replaces its indicator.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolake.functions.rows import join_with_nulls
from immunolake.operators import fact as fact_ops
from immunolake.operators import feeds
from immunolake.operators.staging import stage_observations
from immunolake.plans.ingest import applied_responses, split_records
from immunolake.schemas import BRONZE_COLUMNS, FACT_SCHEMA
from immunolake.session import materialize, scratch_path
from immunolake.sources.bronze import PARTITION_COLUMN
from immunolake.sources.landed import read_once
from immunolake.sources.layers import LayeredTable
from immunolake.sources.snapshots import Snapshot, SnapshotTable

FACT_INPUTS = ["IndicatorCode", "SpatialDim", "TimeDim", "NumericValue"]
FACT_CELL = ["country_code", "year", "disease_name", "vax_name"]


def input_sums(rows: DataFrame, pairings: DataFrame) -> dict[tuple[int, str], tuple]:
    """What the fact is made of, summed up for each step and loaded indicator.

    That is how often each combination of ``FACT_INPUTS`` occurs among rows whose indicator is
    paired: the number of rows and the sums of two hashes, which need no sorting or matching."""
    codes = pairings.select(F.explode(F.array("disease_code", "vax_code")).alias("IndicatorCode")).distinct()
    known = [F.col(c).isNotNull() for c in FACT_INPUTS]  # a hash passes over nulls
    hashes = [F.sum(F.xxhash64(F.lit(seed), *known, *FACT_INPUTS).cast("decimal(38,0)")) for seed in (1, 2)]
    sums = rows.join(codes, "IndicatorCode", "left_semi").groupBy("step", PARTITION_COLUMN).agg(F.count("*"), *hashes)
    return {(r[0], r[1]): tuple(r[2:]) for r in sums.toLocalIterator()}  # one row an indicator and run


class PublishedRuns:
    """Bronze and its fact, kept in step."""

    def __init__(self, bronze: SnapshotTable, indicators: DataFrame, countries: DataFrame, pairings: DataFrame):
        self.bronze, self.pairings = bronze, pairings
        self.dimensions = (indicators, countries, pairings)
        self.facts = LayeredTable(bronze.spark, f"{bronze.root}/facts", FACT_SCHEMA, FACT_CELL)

    def fact(self, snapshot: Snapshot | None = None) -> DataFrame:
        """The fact of a snapshot, the newest by default."""
        return self.facts.read(layers=(snapshot or self.bronze.snapshot()).about["fact_layers"])

    def _with_fact(self, snapshot: Snapshot) -> Snapshot:
        """``snapshot`` with a fact of its own, built from all its rows and not yet visible."""
        fact = fact_ops.coverage_vs_cases(stage_observations(self.bronze.read(snapshot).select(*BRONZE_COLUMNS)), *self.dimensions)
        layers = self.facts.replace_in_steps(fact.withColumn("step", F.lit(0)), fact.limit(0).withColumn("step", F.lit(0)))
        return replace(snapshot, about=snapshot.about | {"fact_layers": list(layers.values())})

    def _renewed_cells(self, rows: DataFrame, steps: list[int]) -> tuple[DataFrame, DataFrame]:
        """The fact's rows and cells that change with each of ``steps``.

        ``rows`` are bronze rows that count from ``step`` on and before ``until``."""
        indicators, _, pairings = self.dimensions
        seen = rows.select(F.col("IndicatorCode").alias("indicator_code"), F.col("SpatialDim").alias("country_code"),
                           F.col("TimeDim").alias("year"), F.col("NumericValue").alias("value"), F.col("step").alias("since"), "until")
        pairs = fact_ops.pairing_rules(pairings, indicators).join(fact_ops.vaccine_indicators(indicators), "vax_code").select(
            F.explode(F.array("disease_code", "vax_code")).alias("indicator_code"), "disease_name", "vax_name").distinct()
        cell = ["step", "country_code", "year"]
        changed = (seen.withColumn("step", F.explode(F.array("since", "until"))).where(F.col("step").isin(steps))
                   .select(*cell, "indicator_code").distinct())
        cells = materialize(changed.where("country_code is not null and year is not null").join(pairs, "indicator_code")
                            .select("step", *FACT_CELL).distinct())
        needed = join_with_nulls(cells, pairs, ["disease_name", "vax_name"]).select(*cell, "indicator_code").distinct()
        states = seen.join(needed, ["country_code", "year", "indicator_code"]).where("since <= step and step < until")
        fact = fact_ops.coverage_vs_cases(states, *self.dimensions, "step")
        return join_with_nulls(fact, cells, ["step", *FACT_CELL], "left_semi"), cells

    def _growth(self, fact: DataFrame, cells: DataFrame, before: DataFrame) -> dict[int, int]:
        """By how many rows the fact grows with each step."""
        old = join_with_nulls(before, cells.select(*FACT_CELL).distinct(), FACT_CELL, "left_semi").withColumn("step", F.lit(-1))
        counts = (fact.select("step", *FACT_CELL, F.lit(1).alias("n")).unionByName(old.select("step", *FACT_CELL, F.lit(1).alias("n")))
                  .unionByName(cells.withColumn("n", F.lit(0))).groupBy("step", *FACT_CELL).agg(F.sum("n").alias("n")))
        earlier = F.lag("n", 1, 0).over(Window.partitionBy(*FACT_CELL).orderBy("step"))
        grown = counts.withColumn("more", F.col("n") - earlier).where("step >= 0").groupBy("step").agg(F.sum("more").alias("more"))
        return {r.step: r.more for r in grown.toLocalIterator()}  # one row a run

    def publish(self, bodies: DataFrame, runs: DataFrame, quarantine_path: str) -> list[tuple[int, bool, bool, int]]:
        """Apply the runs in order of their start, a commit for each that is complete.

        Returns a row per run: run_id, applied, rebuilt (the fact) and n_fact_rows after it."""
        spark, bronze = self.bronze.spark, self.bronze
        current = bronze.snapshot()
        if "fact_layers" not in current.about:
            current = bronze.commit(self._with_fact(replace(current, version=current.version + 1)))
        n_rows = self.fact(current).count()
        checked, records = read_once(bodies.select("fetch_id", "run_id", "indicator_code", "http_status", "body"),
                                     scratch_path(spark, "feed-records"))
        complete = {r.run_id: r.applicable for r in feeds.applicable_runs(runs, checked.where("only_objects")).collect()}
        ordered = [r.run_id for r in runs.orderBy("started_at", "run_id").select("run_id").collect()]
        applied = [run for run in ordered if complete[run]]
        steps = spark.createDataFrame(list(enumerate(applied)), "step int, run_id long")
        chosen = materialize(applied_responses(checked, runs).join(steps, "run_id"))
        codes = [set() for _ in applied]
        for r in chosen.select("step", PARTITION_COLUMN).toLocalIterator():  # one row an indicator and run
            codes[r[0]].add(r[1])
        new, bad = split_records(records.join(chosen.select("fetch_id", "step", "started_at"), "fetch_id"), F.col("started_at"), "step")
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fetch_id").parquet(quarantine_path)
        written = bronze.write_steps(new, len(applied))

        # From which step until which step the rows of a loaded indicator count.
        ends, last = [], {}
        for step, replaced in enumerate(codes):
            ends += [(last.get(code, -1), code, step) for code in replaced]
            last |= dict.fromkeys(replaced, step)
        ends = F.broadcast(spark.createDataFrame(ends, f"step int, {PARTITION_COLUMN} string, until int"))
        number = F.substring_index("write", "-", -1).cast("int")
        old = bronze.read_folders(current.partitions.values()).withColumn("step", F.lit(-1))
        added = bronze.read_folders(where for part in written for where in part.values()).withColumn("step", number)
        touched = bronze.read_folders(where for name, where in current.partitions.items() if bronze.key_of(name) in last)
        sums = input_sums(touched.withColumn("step", F.lit(-1)).unionByName(added), self.pairings)
        rebuilt, held = [], {}
        for step, replaced in enumerate(codes):
            change = [[n - o for n, o in zip(sums.get((step, c), (0, 0, 0)), sums.get((held.get(c, -1), c), (0, 0, 0)))] for c in replaced]
            held |= dict.fromkeys(replaced, step)
            if any(map(sum, zip(*change))):
                rebuilt.append(step)
        layers, growth = {}, {}
        if rebuilt:
            rows = old.unionByName(added).join(ends, ["step", PARTITION_COLUMN], "left").fillna(len(applied), ["until"])
            fact, cells = self._renewed_cells(rows, rebuilt)
            layers = self.facts.replace_in_steps(fact, cells)
            growth = self._growth(self.facts.files.read().where(F.col("layer").isin(list(layers.values())) & ~F.col("is_mark"))
                                  .withColumn("step", F.substring_index("layer", "-", -1).cast("int")), cells, self.fact(current))

        report = []
        for run in ordered:
            step = applied.index(run) if complete[run] else None
            if complete[run]:
                about = {"run": run, "before_run": current.version}
                if step in layers:
                    about["fact_layers"] = [*current.about["fact_layers"], layers[step]]
                current = bronze.commit(bronze.following(current, written[step], codes[step], about))
                n_rows += growth.get(step, 0)
            report.append((run, complete[run], step in rebuilt, n_rows))
        return report

    def withdraw_last(self) -> int | None:
        """Take back the last applied run: bronze and fact are as before it. Returns its run_id, or None.

        The run's rows stay in their snapshot, so nothing is written but the new one."""
        now = self.bronze.snapshot()
        if now.about.get("run") is None:
            return None
        before = self.bronze.snapshot(now.about["before_run"])
        self.bronze.commit(replace(before, version=now.version + 1))
        return now.about["run"]
