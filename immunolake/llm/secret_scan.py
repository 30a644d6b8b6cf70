"""Secret scans over an incremental ledger of text versions.

Every distinct text is a blob, addressed by its SHA-256. The ledger holds the
findings of each blob under each version of the rules; a scan reads only pairs of
blob and version that the ledger lacks, then joins the findings back to all
documents that hold the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.llm.staging import stage, unused_name
from immunolake.plans.sizing import broadcast_if_small
from immunolake.session import scratch_path
from immunolake.sources.tables import table_path

RULES_VERSION = 3

# Kinds in the order that spans with one start are listed: a text that any match
# holds in lower case, the pattern, and the fewest characters of its last group.
RULES = {
    "assign": (("passw", "secret", "token", "api"), re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (("akia",), re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (("",), re.compile(r"([0-9a-f]{24,})"), 24),
    "private_key": (("private key-----",), re.compile(
        # Up to the next end line, whatever header lines or escaped breaks lie between; if there is
        # none before another key begins, as far as the text looks like a key.
        r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
        r"|(?:[A-Za-z0-9+/=\s]|\\[nr])*+))"), 0),
    "web_token": (("eyj",), re.compile(r"(?a)(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+)"), 0),
    "url_login": (("://",), re.compile(r"(?a)\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]*+:([^\s:/@]{3,}+)@"), 3),
}
BASE_KINDS = ["assign", "access", "hex"]
SPANS_TYPE = "array<struct<start: int, rank: int, kind: string, end: int>>"


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """All spans as (start, rank of the kind, kind, end) in code points, in order."""
    lower, spans = text.encode().lower().decode(), []  # ASCII letters only
    for rank, (kind, (signs, pattern, fewest)) in enumerate(RULES.items()):
        if any(sign in lower for sign in signs):
            spans += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[1]) >= fewest]
    return sorted(spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[dict(zip(("start", "rank", "kind", "end"), s)) for s in find_secrets(text)]
                 for text in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "rules_version": RULES_VERSION, "spans": spans})


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return spark.read.schema(f"blob string, rules_version int, spans {SPANS_TYPE}").parquet(ledger_dir)


def update_ledger(docs: DataFrame, ledger_dir: str) -> DataFrame:
    """Scan the texts that the ledger in ``ledger_dir`` lacks and return the ledger's
    findings under the current rules, one row a blob, also if two scans have added it."""
    spark = docs.sparkSession
    spark.createDataFrame([], f"blob string, rules_version int, spans {SPANS_TYPE}").write.mode("append").parquet(ledger_dir)
    current = lambda: read_ledger(spark, ledger_dir).where(F.col("rules_version") == RULES_VERSION)
    blobs = (docs.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    (blobs.join(current().select("blob"), "blob", "left_anti")
     .mapInPandas(_scan, f"blob string, rules_version int, spans {SPANS_TYPE}")
     .write.mode("append").parquet(ledger_dir))
    return current().select("blob", "spans").dropDuplicates(["blob"])


def scan_documents(docs: DataFrame, ledger_dir: str) -> DataFrame:
    """One row per document: doc_id, blob and spans. Null and empty texts have none."""
    ledger = update_ledger(docs, ledger_dir)
    return docs.select("doc_id", blob_of(F.col("text")).alias("blob")).join(ledger, "blob").select("doc_id", "blob", "spans")


def mask_secrets(docs: DataFrame, ledger_dir: str) -> DataFrame:
    """``docs`` with the characters of all secrets replaced by asterisks.

    Rows and other columns stay as they are; only blobs with findings are joined."""
    found = stage(update_ledger(docs, ledger_dir).where(F.size("spans") > 0), "blobs-with-secrets")
    blob, spans = unused_name(docs, "blob"), unused_name(docs, "spans")
    joined = (docs.withColumn(blob, blob_of(docs["text"]))
              .join(broadcast_if_small(found.select(F.col("blob").alias(blob), F.col("spans").alias(spans))),
                    blob, "left"))
    masked = F.when(joined[spans].isNull(), joined["text"]).otherwise(_masked(joined["text"], joined[spans]))
    return joined.withColumn("text", masked).select(*[F.col(f"`{c}`") for c in docs.columns])


def _masked(text: Column, spans: Column) -> Column:
    """Every span overlaid with as many asterisks; lengths and offsets stay the same."""
    length = lambda s: s["end"] - s["start"]
    return F.aggregate(spans, text, lambda done, s: F.overlay(
        done, F.repeat(F.lit("*"), length(s)), s["start"] + 1, length(s)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the ``documents`` table against a fresh ledger."""
    found = scan_documents(spark.read.parquet(table_path(tables_dir, "documents")), scratch_path(spark, "secret-ledger"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
