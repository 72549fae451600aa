"""Avro wire format: fixed bytes, native encoding and the executor-side decoder."""

import json

import pytest
from pyspark.sql import functions as F

from tagflow.functions import avro
from tagflow.sources.avro_decode import AvroError, SchemaMismatch, compile_reader, decode_body, split_frame
from tagflow.sources.topics import read_records

KEY = {"namespace": "tweet.key.avro", "type": "record", "name": "key",
       "fields": [{"name": "lang", "type": "string"}]}
TT_KEY = {"namespace": "tt.key.avro", "type": "record", "name": "tt_key",
          "fields": [{"name": "hashtag", "type": "string"}]}
TT_VALUE = {"namespace": "tt.value.avro", "type": "record", "name": "tt_value",
            "fields": [{"name": "count", "type": "long"}]}
MIXED = {"type": "record", "name": "m", "fields": [
    {"name": "s", "type": ["null", "string"]}, {"name": "a", "type": {"type": "array",
                                                                      "items": "string"}},
    {"name": "b", "type": "boolean"}, {"name": "n", "type": "long"}]}


def _hex(spark, col, schema):
    return spark.range(1).select(F.hex(avro.encode(col, schema))).first()[0].lower()


def test_fixed_bodies(spark):
    assert _hex(spark, F.struct(F.lit("es").alias("lang")), KEY) == "046573"
    assert _hex(spark, F.struct(F.lit("spark").alias("hashtag")), TT_KEY) == "0a737061726b"
    assert _hex(spark, F.struct(F.lit("españa").alias("hashtag")), TT_KEY) == "0e65737061c3b161"
    assert _hex(spark, F.struct(F.lit(7).cast("bigint").alias("count")), TT_VALUE) == "0e"
    assert _hex(spark, F.struct(F.lit(300).cast("bigint").alias("count")), TT_VALUE) == "d804"


def test_union_array_and_frame(spark):
    row = F.struct(F.lit(None).cast("string").alias("s"), F.array(F.lit("a"), F.lit("B")).alias("a"),
                   F.lit(True).alias("b"), F.lit(-1).cast("bigint").alias("n"))
    assert _hex(spark, row, MIXED) == "00" + "0402610242" + "00" + "01" + "01"
    row2 = F.struct(F.lit("a").alias("s"), F.array().cast("array<string>").alias("a"),
                    F.lit(False).alias("b"), F.lit(0).cast("bigint").alias("n"))
    assert _hex(spark, row2, MIXED) == "020261" + "00" + "00" + "00"
    framed = spark.range(1).select(F.hex(avro.framed(F.struct(F.lit("es").alias("lang")), KEY, 1)))
    assert framed.first()[0].lower() == "0000000001046573"
    plain = spark.range(1).select(F.hex(avro.be_long_bytes(F.lit(300).cast("bigint"))))
    assert plain.first()[0].lower() == "000000000000012c"


@pytest.mark.parametrize("n", [0, 1, -1, 63, 64, -65, 300, 2**31, -2**63, 2**63 - 1])
def test_long_round_trip(spark, n):
    df = spark.range(1).select(F.lit(n).cast("bigint").alias("n"))
    out = df.select(avro.framed(F.struct(F.col("n").alias("count")), TT_VALUE, 4).alias("p"))
    row = avro.framed_long(out, "p", 4, "back").first()
    assert row.back == n
    sid, body = split_frame(bytes(row.p))
    assert sid == 4 and decode_body(compile_reader(TT_VALUE), body) == {"count": n}


def test_decoder_rejects_truncated_and_trailing():
    reader = compile_reader(TT_KEY)
    body = bytes.fromhex("0a737061726b")
    assert decode_body(reader, body) == {"hashtag": "spark"}
    with pytest.raises(AvroError):
        decode_body(reader, body[:-1])
    with pytest.raises(AvroError):
        decode_body(reader, body + b"\x00")


def test_spark_type_of_tweet_schema(spark, sf_dir):
    from tagflow.sources.avro_decode import load_registry
    from tagflow.sources.tables import read_registry

    reg = load_registry(read_registry(spark, sf_dir))
    t = avro.spark_type(reg[2]["schema"])
    assert [f.name for f in t.fields][:3] == ["id", "text", "lang"]
    assert t["inReplyToScreenName"].nullable and not t["id"].nullable
    assert avro.full_name(json.dumps(reg[2]["schema"])) == "tweet.value.avro.tweet"


def _long(n):
    """Zig-zag varint of any whole number."""
    z, out = (n << 1) if n >= 0 else (-n << 1) - 1, b""
    while z > 127:
        z, out = z >> 7, out + bytes([z & 127 | 128])
    return out + bytes([z])


@pytest.mark.parametrize(("kind", "bits"), [("int", 31), ("long", 63)])
def test_numbers_out_of_range_do_not_decode(kind, bits):
    reader = compile_reader(kind)
    for n in (2 ** bits - 1, -2 ** bits, 0, -1):
        assert decode_body(reader, _long(n)) == n
    for n in (2 ** bits, -2 ** bits - 1, 2 ** 70, 2 ** 34):
        if n.bit_length() > bits:
            with pytest.raises(AvroError):
                decode_body(reader, _long(n))


OLD = {"type": "record", "name": "m", "namespace": "x", "fields": [
    {"name": "gone", "type": {"type": "array", "items": {"type": "map", "values": "double"}}},
    {"name": "n", "type": "int"}, {"name": "s", "type": "string"},
    {"name": "kind", "type": {"type": "enum", "name": "kinds", "symbols": ["A", "B", "C"]}},
    {"name": "again", "type": "kinds"}]}
NEW = {"type": "record", "name": "m", "namespace": "x", "fields": [
    {"name": "kind", "type": {"type": "enum", "name": "kinds", "symbols": ["B", "A", "Z"], "default": "Z"}},
    {"name": "s", "type": ["null", "string"], "default": None}, {"name": "n", "type": "double"},
    {"name": "added", "type": {"type": "array", "items": "int"}, "default": [7]}]}


def test_fields_are_matched_by_name():
    body = _long(1) + _long(1) + b"\x02k" + b"\0" * 8 + b"\0\0" + _long(-3) + b"\x04ab"
    assert decode_body(compile_reader(OLD), body + _long(0) + _long(1)) == {
        "gone": [{"k": 0.0}], "n": -3, "s": "ab", "kind": "A", "again": "B"}
    reader = compile_reader(OLD, NEW)
    found = decode_body(reader, body + _long(0) + _long(2))
    assert found == {"kind": "A", "s": "ab", "n": -3.0, "added": [7]} and isinstance(found["n"], float)
    assert decode_body(reader, body + _long(2) + _long(0))["kind"] == "Z"
    for bad in (body, body + _long(0) + _long(3), body + _long(0) + _long(0) + b"\0"):
        with pytest.raises(AvroError):
            decode_body(reader, bad)
    with pytest.raises(SchemaMismatch):
        compile_reader(NEW, OLD)


def test_versions_of_one_topic_read_as_one_type(spark):
    """A version that lacks a wanted field is set aside; other records of the topic are not lost."""
    schemas = {1: OLD, 2: NEW, 3: OLD | {"fields": OLD["fields"][:2]}, 4: OLD | {"namespace": "y"}}
    registry = {i: {"full_name": avro.full_name(s), "version": i, "schema": s} for i, s in schemas.items()}
    wanted = OLD | {"fields": [{"name": "s", "type": ["null", "string"], "default": None},
                               {"name": "kind", "type": "string"}]}
    wanted["fields"][1]["type"] = NEW["fields"][0]["type"]
    old = b"\0" + _long(5) + b"\x04ab" + _long(1) + _long(1)
    new = _long(0) + b"\x02\x02c" + b"\0" * 8 + b"\0"
    values = [b"\0\0\0\0" + bytes([i]) + body for i, body in
              ((1, old), (2, new), (3, b"\0" + _long(5)), (4, old), (1, old[:-1]), (9, old))] + [None, b"{}"]
    rows = spark.createDataFrame([(None, v) for v in values], "key binary, value binary")
    found = read_records(rows, registry, wanted).collect()
    assert [r.reason for r in found] == [None, None, "incompatible_schema", "wrong_record", "bad_body",
                                         "unknown_schema", "null_value", "too_short"]
    assert [r.record and tuple(r.record) for r in found[:3]] == [("ab", "B"), ("c", "B"), None]
