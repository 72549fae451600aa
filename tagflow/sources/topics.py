"""Topic records (envelope rows: key, value, topic, partition, offset, timestamp).

Validation checks what can be checked on the bytes with column expressions
(null, length, magic byte, schema id, registered record name) and decodes
only the records that pass, on the executors, to confirm that the body and
key decode completely.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions import avro
from tagflow.sources.avro_decode import (AvroError, Reader, SchemaMismatch, compile_reader, decode_body,
                                         render_batches, split_frame)

# Executors may not have this package installed: ship the code of the
# functions that run inside tasks with the tasks themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])

TWEET_RECORD = "tweet.value.avro.tweet"
TWEET_KEY_SCHEMA_ID = 1
# Validation reasons, in the order the checks apply.
REASONS = ["null_value", "too_short", "bad_magic", "unknown_schema", "wrong_record", "incompatible_schema",
           "bad_body", "bad_key"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def header_reason(df: DataFrame, registry: dict[int, dict], record: str = TWEET_RECORD) -> F.Column:
    """First failing header check of ``value``, or null when the header is acceptable."""
    value = F.col("value")
    known = list(registry)
    right = [sid for sid, r in registry.items() if r["full_name"] == record]
    sid = avro.schema_id(value)
    return (F.when(value.isNull(), "null_value")
            .when(F.octet_length(value) < 5, "too_short")
            .when(avro.magic_byte(value) != 0, "bad_magic")
            .when(~sid.isin(known), "unknown_schema")
            .when(~sid.isin(right), "wrong_record"))


def _readers(registry: dict[int, dict], wanted: dict) -> dict[int, Reader | None]:
    """Readers of all versions of the wanted record; None for one that cannot be read as it."""
    found: dict[int, Reader | None] = {}
    for sid, entry in registry.items():
        if entry["full_name"] == avro.full_name(wanted):
            try:
                found[sid] = compile_reader(entry["schema"], wanted)
            except SchemaMismatch:
                found[sid] = None
    return found


def _read_batches(batches: Iterator, registry: dict[int, dict], wanted: dict, key_id: int | None,
                  arrow_type, fail_fast: bool) -> Iterator:
    import pyarrow as pa

    readers = _readers(registry, wanted)
    key_reader = compile_reader(registry[key_id]["schema"]) if key_id in registry else None

    def read(value: bytes, key: bytes | None) -> tuple[str | None, dict | None]:
        sid, body = split_frame(value)
        if readers[sid] is None:
            return "incompatible_schema", None
        try:
            record = decode_body(readers[sid], body)
        except AvroError:
            return "bad_body", None
        if key_id is not None and key is not None:
            found, key_body = split_frame(key)
            try:
                if found != key_id or key_reader is None:
                    return "bad_key", None
                decode_body(key_reader, key_body)
            except AvroError:
                return "bad_key", None
        return None, record

    for rb in batches:
        names = rb.schema.names
        columns = [rb.column(names.index(c)).to_pylist() for c in ("reason", "value", "key")]
        found = [(reason, None) if reason else read(value, key) for reason, value, key in zip(*columns)]
        bad = next((reason for reason, _ in found if reason), None)
        if fail_fast and bad:
            raise ValueError(f"invalid topic record: {bad}")
        kept = [n for n in names if n != "reason"]
        cols = [rb.column(names.index(n)) for n in kept]
        cols += [pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], arrow_type)]
        yield pa.RecordBatch.from_arrays(cols, names=[*kept, "reason", "record"])


def read_records(df: DataFrame, registry: dict[int, dict], wanted: dict, key_id: int | None = None,
                 fail_fast: bool = False) -> DataFrame:
    """Read topic values, written under any version of a record type, as the type ``wanted``.

    Each value is decoded with the schema it names. Fields are matched by name: those that
    ``wanted`` lacks are skipped, and missing ones take the default it gives. Adds
    ``record`` and ``reason``, which is null for a record that was read, and else the first
    of ``REASONS`` that applies: a value of another record type is a 'wrong_record', and a
    version that lacks a field without default is an 'incompatible_schema'. Keys are
    checked against the schema ``key_id`` if given; a null key is valid. With ``fail_fast``
    the job stops at the first bad record instead.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    record_type = avro.spark_type(wanted)
    checked = df.withColumn("reason", header_reason(df, registry, avro.full_name(wanted)))
    out_schema = T.StructType([f for f in checked.schema.fields if f.name != "reason"]
                              + [T.StructField("reason", T.StringType()), T.StructField("record", record_type)])
    arrow_type = to_arrow_type(record_type)
    return checked.mapInArrow(
        lambda it: _read_batches(it, registry, wanted, key_id, arrow_type, fail_fast), out_schema)


def registered_type(registry: dict[int, dict], record: str) -> dict:
    """The first registered version of a record type."""
    return registry[min(sid for sid, r in registry.items() if r["full_name"] == record)]["schema"]


def validate_tweets(df: DataFrame, registry: dict[int, dict], fields: list[str] | None = None,
                    key_id: int = TWEET_KEY_SCHEMA_ID, fail_fast: bool = False,
                    check_key: bool = True) -> DataFrame:
    """Add ``reason`` (null when valid) and the decoded ``tweet`` to tweet topic records.

    See ``read_records``. ``fields`` limits the decoded struct to the listed tweet fields.
    Without ``check_key`` a record is judged by its value alone, as the count jobs do.
    """
    wanted = registered_type(registry, TWEET_RECORD)
    if fields is not None:
        wanted = wanted | {"fields": [f for name in fields for f in wanted["fields"] if f["name"] == name]}
    return read_records(df, registry, wanted, key_id if check_key else None, fail_fast) \
        .withColumnRenamed("record", "tweet")


def valid_tweets(df: DataFrame, registry: dict[int, dict], fields: list[str]) -> DataFrame:
    """Records with a valid tweet as value, its listed fields decoded into ``tweet``."""
    return validate_tweets(df, registry, fields, check_key=False).where(F.col("reason").isNull()).drop("reason")


def rendered_records(records: DataFrame, registry: dict[int, dict], tweet_topic: str = "twitter") -> DataFrame:
    """Keys and values of any topic as JSON: (topic, partition, offset, key_json, value_json, status).

    Records of the tweet topic are framed. Others are framed when the key (or, for a null
    key, the value) starts with byte 0 and names a registered schema; else they are plain
    text keys with 8-byte counts.
    """
    probe = F.coalesce("key", "value")
    framed = (F.col("topic") == tweet_topic) | (avro.magic_byte(probe) == 0) & avro.schema_id(probe).isin(list(registry))
    rows = records.select("topic", "partition", "offset", "key", "value", F.coalesce(framed, F.lit(False)).alias("framed"))
    out = T.StructType(rows.schema.fields + [T.StructField(c, T.StringType())
                                             for c in ("key_json", "value_json", "status")])
    return rows.mapInArrow(lambda it: render_batches(it, registry), out).drop("key", "value", "framed")
