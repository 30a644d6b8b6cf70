"""Fetch indicator responses from the feed service, and go on where a run stopped.

A run asks for a list of indicators: one GET of ``<base_url>/<indicator_code>`` for each
position of the list, spread over executors. Its ledger is a folder in shared storage.
Each task keeps its response there as soon as it has come, in a file whose name tells
position, attempt and outcome. A run that was stopped is resumed from the names alone:
only positions without a good response are fetched again, the first missing one first.

A response is kept as it came, with its status. Where none came, or it was cut off or is
no UTF-8 text, the status is 0 and the body null, so one failure never ends the run and
validation can judge all of it before anything is applied.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from immunolake.sources.files import AlreadyThere, children, committed_file, filesystem, publish_text

RESPONSE_SCHEMA = ("pos long, attempt int, indicator_code string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
                   "http_status int, body string")
FETCHED_SCHEMA = "pos long, attempt int, indicator_code string, good boolean"
# Seconds to wait for one response.
DEFAULT_TIMEOUT = 30
# Responses that one run can have; fetch ids of a run start at its id times this.
RUN_IDS = 2 ** 32


def get(url: str, timeout: float) -> tuple[int, str | None]:
    """Status and text of one response; (0, None) where no whole text came."""
    import http.client
    import urllib.error
    import urllib.request

    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            body = response.read()
            return getattr(response, "status", None) or 200, body.decode("utf-8")
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        return 0, None


def _file_name(pos: int, attempt: int, good: bool) -> str:
    return f"{pos:012d}.{attempt:06d}.{'good' if good else 'bad'}.json"


class _Request(InputPartition):
    def __init__(self, pos: int, attempt: int, code: str):
        super().__init__(pos)
        self.pos, self.attempt, self.code = pos, attempt, code


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url, self.ledger = options["base_url"].rstrip("/"), options["ledger"]
        self.requests, self.timeout = json.loads(options["requests"]), float(options["timeout"])

    def partitions(self):
        return [_Request(*request) for request in self.requests]

    def read(self, partition):
        from immunolake.functions.json_bodies import read_body

        pos, attempt, code = partition.pos, partition.attempt, partition.code
        if self._kept(_file_name(pos, attempt, True)):  # an earlier try of this task got as far as this
            yield pos, attempt, code, True
            return
        now = lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
        fetched_at = now()
        status, body = get(f"{self.base_url}/{code}", self.timeout)
        good = read_body(status, body)[0] is None
        with committed_file(self.ledger, _file_name(pos, attempt, good)) as out:
            out.write(json.dumps({"pos": pos, "attempt": attempt, "indicator_code": code, "fetched_at": fetched_at,
                                  "landed_at": now(), "http_status": status, "body": body}).encode())
        yield pos, attempt, code, good

    def _kept(self, name: str) -> bool:
        from pyarrow import fs

        store, path = filesystem(self.ledger)
        return store.get_file_info(f"{path}/{name}").type == fs.FileType.File


class IndicatorFeedSource(DataSource):
    """Options: base_url, ledger (folder), requests (JSON list of position, attempt and code), timeout."""

    @classmethod
    def name(cls):
        return "indicator_feed"

    def schema(self):
        return FETCHED_SCHEMA

    def reader(self, schema):
        return _FeedReader(self.options)


class FetchRun:
    """A run of fetches and its ledger, in the folder ``<ledgers>/run=<run_id>``."""

    def __init__(self, spark: SparkSession, ledgers: str, run_id: int):
        self.spark, self.run_id = spark, run_id
        self.ledger = f"{ledgers.rstrip('/')}/run={run_id}"

    def request(self, codes: list[str]) -> None:
        """Note which indicators the run wants, in order. A run keeps its first list."""
        try:
            publish_text(self.spark, f"{self.ledger}/requested", "codes.json", json.dumps(codes))
        except AlreadyThere:
            pass

    def requested(self) -> list[str]:
        return json.loads(self.spark.read.text(f"{self.ledger}/requested/codes.json", wholetext=True).first()[0])

    def missing(self) -> list[tuple[int, int, str]]:
        """Positions without a good response, in order, with the number of the next attempt and the code."""
        good, attempts = set(), {}
        for name in children(self.spark, f"{self.ledger}/responses"):
            if name.endswith(".json") and not name.startswith("."):
                pos, attempt, outcome = name.split(".")[:3]
                attempts[int(pos)] = max(attempts.get(int(pos), 0), int(attempt))
                if outcome == "good":
                    good.add(int(pos))
        return [(pos, attempts.get(pos, 0) + 1, code) for pos, code in enumerate(self.requested()) if pos not in good]

    def fetch(self, base_url: str, timeout: float = DEFAULT_TIMEOUT) -> list[tuple[int, int, str]]:
        """Fetch all that is missing, once each, and return which positions those were.

        Responses are kept one by one. If this is stopped, the next call goes on from there."""
        missing = self.missing()
        if missing:
            self.spark.dataSource.register(IndicatorFeedSource)
            (self.spark.read.format("indicator_feed").option("base_url", base_url).option("timeout", str(timeout))
             .option("ledger", f"{self.ledger}/responses").option("requests", json.dumps(missing)).load()
             .write.format("noop").mode("overwrite").save())
        return missing

    def record(self, responses: DataFrame) -> None:
        """Add responses that came by another way: landed bodies with ``pos``, their place in the run's list."""
        folder, order = f"{self.ledger}/responses", Window.partitionBy("pos").orderBy("fetch_id")

        def keep(rows) -> None:
            from immunolake.functions.json_bodies import read_body

            for row in rows:
                good = read_body(row.http_status, row.body)[0] is None
                with committed_file(folder, _file_name(row.pos, row.attempt, good)) as out:
                    out.write(json.dumps({**row.asDict(), "fetched_at": row.fetched_at.isoformat(timespec="microseconds"),
                                          "landed_at": row.landed_at.isoformat(timespec="microseconds")}).encode())

        attempts = responses.select("fetch_id", "pos", F.row_number().over(order).alias("attempt"))
        (responses.drop("pos", "run_id").join(attempts, "fetch_id").drop("fetch_id").foreachPartition(keep))

    def responses(self) -> DataFrame:
        """All responses of the run as landed bodies. ``fetch_id`` follows landing order; later
        attempts add to it and change none."""
        kept = self.spark.read.schema(RESPONSE_SCHEMA).json(f"{self.ledger}/responses")
        # Only the small columns are put in order; the bodies stay spread.
        order = Window.orderBy("landed_at", "pos", "attempt")
        ids = kept.select("pos", "attempt", "landed_at").withColumn(
            "fetch_id", F.lit(self.run_id * RUN_IDS) + F.row_number().over(order)).drop("landed_at")
        return kept.join(ids, ["pos", "attempt"]).select(
            "fetch_id", F.lit(self.run_id).cast("bigint").alias("run_id"), "indicator_code", "fetched_at", "landed_at",
            "http_status", "body")
