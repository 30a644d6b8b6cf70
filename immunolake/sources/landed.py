"""Landed feed responses as rows: one for each body, one for each of its records."""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, MapType, StringType, StructField, StructType

from immunolake.functions.json_bodies import as_text, read_body
from immunolake.plans.sizing import partitions_for
from immunolake.schemas import FEED_FIELDS, NUMERIC_FEED_FIELDS

RECORDS_PER_BATCH = 10_000
# JSON is many times smaller in its files; so much of them makes bodies for one task.
FILE_BYTES_PER_TASK = 8 * 1024 * 1024
# So much of a body is decoded at a time.
DECODED_BYTES = 1024 * 1024
KNOWN_KEYS = frozenset(FEED_FIELDS)

BODY_FIELDS = [StructField("reason", StringType()), StructField("n_records", LongType()),
               StructField("only_objects", BooleanType())]
RECORD_FIELDS = [StructField("ordinal", IntegerType()), *[StructField(f, StringType()) for f in FEED_FIELDS],
                 StructField("text_fields", ArrayType(StringType())), StructField("extra", MapType(StringType(), StringType()))]
ARROW = {StringType(): pa.string(), LongType(): pa.int64(), BooleanType(): pa.bool_(), IntegerType(): pa.int32(),
         ArrayType(StringType()): pa.list_(pa.string()), MapType(StringType(), StringType()): pa.map_(pa.string(), pa.string())}


def _record(record: object, ordinal: int, wanted: list[str]) -> list:
    """The values of ``RECORD_FIELDS``; the keys that are not feed fields go to ``extra``."""
    get = (record if isinstance(record, dict) else {}).get
    values = []
    for field in wanted:
        if field in KNOWN_KEYS:
            value = get(field)
            values.append(value if value is None or type(value) is str and value.isascii() else as_text(value))
        elif field == "ordinal":
            values.append(ordinal)
        elif field == "text_fields":
            values.append([f for f in NUMERIC_FEED_FIELDS if type(get(f)) is str])  # a number is a Number
        else:
            values.append([(as_text(k), as_text(v)) for k, v in record.items() if k not in KNOWN_KEYS] if isinstance(record, dict) else [])
    return values


def _pieces(body: pa.StringScalar) -> Iterator[str] | None:
    """A body's text, decoded piece by piece, so that there is no second copy of it."""
    if not body.is_valid:
        return None
    text, decoder = memoryview(body.as_buffer()), codecs.getincrementaldecoder("utf-8")()
    return (decoder.decode(text[at:at + DECODED_BYTES], at + DECODED_BYTES >= len(text)) for at in range(0, len(text), DECODED_BYTES))


def _read(kept: int, wanted: list[str], with_bodies: bool):
    fields = [f for f in (*BODY_FIELDS, *RECORD_FIELDS) if f.name in wanted or f in BODY_FIELDS and with_bodies]
    types, added = [ARROW[f.dataType] for f in fields], [f.name for f in fields]

    def arrays(rows: list[list]) -> list[pa.Array]:
        values = list(zip(*rows)) or [()] * len(types)
        return [pa.array(v, t) for v, t in zip(values, types)]

    def collect(records: Iterator[object]) -> tuple[int, bool, list[list[pa.Array]]]:
        """How many records there are, whether all are objects, and their fields in batches."""
        n, only_objects, batches, rows = 0, True, [], []
        for record in records:
            only_objects = only_objects and isinstance(record, dict)
            if wanted:
                rows.append([None] * 3 * with_bodies + _record(record, n, wanted))
            n += 1
            if len(rows) == RECORDS_PER_BATCH:
                batches.append(arrays(rows))
                rows = []
        return n, only_objects, batches + [arrays(rows)] * bool(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bodies = [*batch.schema.names[:kept], *added], []
            for at, (status, body) in enumerate(zip(batch.column(kept), batch.column(kept + 1))):
                reason, (n, only_objects, parts) = read_body(status.as_py(), _pieces(body), collect)
                bodies.append([reason, n if reason is None else None, only_objects])
                while parts:
                    part = parts.pop(0)
                    place = pa.array([at] * len(part[0]), pa.int32())
                    yield pa.RecordBatch.from_arrays([*[batch.column(c).take(place) for c in range(kept)], *part], names)
            if with_bodies:
                yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *arrays([b + [None] * len(wanted) for b in bodies])], names)

    return run


def _rows(bodies: DataFrame, wanted: list[str], with_bodies: bool) -> DataFrame:
    kept = [f for f in bodies.schema.fields if f.name not in ("http_status", "body")]
    added = [f for f in (*BODY_FIELDS, *RECORD_FIELDS) if f.name in wanted or f in BODY_FIELDS and with_bodies]
    spread = bodies.select(*[f.name for f in kept], "http_status", "body")
    if not bodies.isStreaming:
        spread = spread.repartition(partitions_for(bodies, FILE_BYTES_PER_TASK), "fetch_id")
    return spread.mapInArrow(_read(len(kept), wanted, with_bodies), StructType([*kept, *added]))


def checked_bodies(bodies: DataFrame) -> DataFrame:
    """Every response without its body, and with reason, n_records, only_objects (whether
    all records are objects) and verdict: ok, empty or invalid."""
    return _with_verdict(_rows(bodies, [], True))


def _with_verdict(checked: DataFrame) -> DataFrame:
    verdict = F.when(F.col("reason").isNotNull(), "invalid").when(F.col("n_records") == 0, "empty").otherwise("ok")
    return checked.withColumn("verdict", verdict)


def body_records(bodies: DataFrame, *fields: str) -> DataFrame:
    """One row per record of the valid responses: the columns of its response but the body,
    ordinal (its place from 0), and the ``fields`` asked for.

    Fields are feed fields as text, ``text_fields`` (the numeric fields that came as JSON
    strings) and ``extra`` (all other keys); without any, all are given. A record that is
    not an object has no fields."""
    wanted = [f.name for f in RECORD_FIELDS if not fields or f.name in ("ordinal", *fields)]
    return _rows(bodies, wanted, False)


def read_once(bodies: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the responses a single time into ``path``; what ``checked_bodies`` and ``body_records`` give."""
    spark, wanted = bodies.sparkSession, [f.name for f in RECORD_FIELDS]
    parsed = _rows(bodies, wanted, True)
    parsed.write.parquet(path)
    rows = spark.read.schema(parsed.schema).parquet(path)
    checked = _with_verdict(rows.where("ordinal is null").drop(*wanted))
    return checked, rows.where("ordinal is not null").drop(*[f.name for f in BODY_FIELDS])
