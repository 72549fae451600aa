"""Avro binary encoding as Spark column expressions, and Avro-to-Spark types.

Topic records carry a frame: byte 0, a 4-byte big-endian schema id, then the
Avro binary body. Encoding is built here from ordinary column functions
(shifts, ``hex``, ``concat``, ``transform``), so it runs inside the JVM with
the rest of the plan instead of in a Python worker. A value is encoded to
upper-case hex text first and turned into bytes once with ``unhex``.

Only the types the tweet and result schemas use are supported: long, int,
string, boolean, null-first unions, arrays and nested records.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC_HEX = "00"


def parse_schema(schema: str | dict) -> dict:
    return json.loads(schema) if isinstance(schema, str) else schema


def full_name(schema: str | dict) -> str:
    """Namespace-qualified record name, as registered for the schema."""
    s = parse_schema(schema)
    ns = s.get("namespace")
    return f"{ns}.{s['name']}" if ns else s["name"]


def _nullable_branch(t: Any) -> Any | None:
    """For a union of null and one type, the non-null type; else None."""
    if isinstance(t, list) and len(t) == 2 and "null" in t:
        return t[1] if t[0] == "null" else t[0]
    return None


def spark_type(t: Any) -> T.DataType:
    """Spark type for an Avro schema (record, array, union with null, primitives)."""
    if isinstance(t, str):
        return {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
                "boolean": T.BooleanType(), "double": T.DoubleType(),
                "float": T.FloatType(), "bytes": T.BinaryType()}[t]
    if isinstance(t, list):
        inner = _nullable_branch(t)
        if inner is None:
            raise ValueError(f"unsupported union {t}")
        return spark_type(inner)
    kind = t["type"]
    if kind == "record":
        return T.StructType([
            T.StructField(f["name"], spark_type(f["type"]), _nullable_branch(f["type"]) is not None)
            for f in t["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(t["items"]), _nullable_branch(t["items"]) is not None)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(t["values"]), _nullable_branch(t["values"]) is not None)
    if kind in ("enum", "fixed"):
        return T.StringType() if kind == "enum" else T.BinaryType()
    return spark_type(kind)


# ---------------------------------------------------------------- varints


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def varint_hex(n: Column) -> Column:
    """Zig-zag varint of a long, as hex text (1 to 10 bytes).

    The lambdas keep the generated code of wide records small enough to compile, and
    evaluate ``n`` once.
    """
    def encoded(z: Column) -> Column:
        last = F.floor((F.length(F.bin(z)) - 1) / 7).cast("int")
        groups = F.transform(F.sequence(F.lit(0), last), lambda i: _hex_byte(
            F.call_function("shiftrightunsigned", z, i * 7).bitwiseAND(F.lit(127))
            .bitwiseOR(F.when(i < last, 128).otherwise(0))))
        return F.when(z.between(0, 127), _hex_byte(z)).otherwise(F.array_join(groups, ""))

    n = n.cast("bigint")
    return F.transform(F.array(F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))), encoded)[0]


def string_hex(s: Column) -> Column:
    """Avro string: varint byte length, then the UTF-8 bytes."""
    return F.concat(varint_hex(F.octet_length(s)), F.hex(s))


# ---------------------------------------------------------------- encoder


def encode_hex(col: Column, t: Any) -> Column:
    """Avro binary encoding of ``col`` under schema ``t``, as hex text."""
    if isinstance(t, list):
        inner = _nullable_branch(t)
        if inner is None:
            raise ValueError(f"unsupported union {t}")
        null_first = t[0] == "null"
        value_idx, null_idx = ("02", "00") if null_first else ("00", "02")
        return F.when(col.isNull(), F.lit(null_idx)).otherwise(
            F.concat(F.lit(value_idx), encode_hex(col, inner)))
    if isinstance(t, str):
        if t in ("long", "int"):
            return varint_hex(col)
        if t == "string":
            return string_hex(col)
        if t == "boolean":
            return F.when(col, F.lit("01")).otherwise(F.lit("00"))
        raise ValueError(f"unsupported type {t}")
    kind = t["type"]
    if kind == "record":
        return F.concat(*[encode_hex(col.getField(f["name"]), f["type"]) for f in t["fields"]])
    if kind == "array":
        items = t["items"]
        body = F.array_join(F.transform(col, lambda e: encode_hex(e, items)), "")
        # One block holding every element, then the zero end marker.
        return F.when(F.size(col) == 0, F.lit("00")).otherwise(
            F.concat(varint_hex(F.size(col)), body, F.lit("00")))
    return encode_hex(col, kind)


def encode(col: Column, schema: str | dict) -> Column:
    """Avro binary body of ``col`` as BINARY."""
    return F.unhex(encode_hex(col, parse_schema(schema)))


def framed(col: Column, schema: str | dict, schema_id: int) -> Column:
    """Framed record: byte 0, big-endian schema id, Avro body; null stays null."""
    header = MAGIC_HEX + f"{schema_id:08x}"
    body = encode_hex(col, parse_schema(schema))
    return F.when(col.isNull(), F.lit(None).cast("binary")).otherwise(
        F.unhex(F.concat(F.lit(header), body)))


# ---------------------------------------------------------------- headers


def magic_byte(payload: Column) -> Column:
    """First byte of a payload as an int (null when the payload is empty)."""
    return F.when(F.octet_length(payload) >= 1,
                  F.conv(F.hex(F.substring(payload, 1, 1)), 16, 10).cast("int"))


def schema_id(payload: Column) -> Column:
    """Bytes 2-5 of a framed payload as a big-endian number (null if shorter)."""
    return F.when(F.octet_length(payload) >= 5,
                  F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint"))


def be_long(payload: Column) -> Column:
    """An 8-byte big-endian signed long; null unless exactly 8 bytes."""
    return F.when(F.octet_length(payload) == 8,
                  F.conv(F.hex(payload), 16, -10).cast("bigint"))


def be_long_bytes(n: Column) -> Column:
    """A long as 8 big-endian bytes (two's complement)."""
    hi = F.shiftrightunsigned(n.cast("bigint"), 32)
    lo = n.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.concat(F.lpad(F.hex(hi), 8, "0"), F.lpad(F.hex(lo), 8, "0")))


# ---------------------------------------------------------------- native decoding


def _byte_at(payload: Column, pos: int) -> Column:
    """Byte at 1-based ``pos`` as an int, null past the end."""
    return F.when(F.octet_length(payload) >= pos,
                  F.conv(F.hex(F.substring(payload, pos, 1)), 16, 10).cast("int"))


def with_varint(df, payload: str, pos: int, prefix: str):
    """Add ``{prefix}_len`` and ``{prefix}_val``: the zig-zag varint starting at 1-based
    ``pos`` of column ``payload`` (both null when the payload ends inside it or
    it runs past ten bytes).

    The length is computed as its own column first so that the value and the
    later checks reuse it instead of repeating the byte tests. Used for the
    short result records, whose fields sit at fixed positions, so no per-row
    loop is needed.
    """
    df = df.withColumn(f"{prefix}_hex", F.hex(F.substring(F.col(payload), pos, 10)))
    h = F.col(f"{prefix}_hex")
    b = [F.when(F.length(h) >= 2 * i + 2,
                F.conv(F.substring(h, 2 * i + 1, 2), 16, 10).cast("int")) for i in range(10)]
    length = F.when(b[0] < 128, F.lit(1))
    for i in range(1, 10):
        length = length.when(b[i] < 128, F.lit(i + 1))
    df = df.withColumn(f"{prefix}_len", length)
    n = F.col(f"{prefix}_len")
    acc = F.lit(0).cast("bigint")
    for i in range(10):
        part = F.shiftleft(b[i].cast("bigint").bitwiseAND(F.lit(127)), 7 * i)
        acc = acc.bitwiseOR(F.when(n > i, part).otherwise(F.lit(0).cast("bigint")))
    value = F.shiftrightunsigned(acc, 1).bitwiseXOR(-(acc.bitwiseAND(F.lit(1))))
    return df.withColumn(f"{prefix}_val", F.when(n.isNotNull(), value)).drop(f"{prefix}_hex")


def framed_header_ok(payload: Column, expect_id: int) -> Column:
    return (magic_byte(payload) == 0) & (schema_id(payload) == expect_id)


def framed_string(df, payload: str, expect_id: int, out: str):
    """Add ``out``: the single string field of a framed record ``{s: string}`` as BINARY,
    null unless the payload is framed with ``expect_id`` and consumed exactly."""
    df = with_varint(df, payload, 6, "_s")
    p, k, n = F.col(payload), F.col("_s_len"), F.col("_s_val")
    ok = framed_header_ok(p, expect_id) & (n >= 0) & (F.octet_length(p) == F.lit(5) + k + n)
    return df.withColumn(out, F.when(ok, F.substring(p, F.lit(6) + k, n.cast("int")))) \
        .drop("_s_len", "_s_val")


def framed_long(df, payload: str, expect_id: int, out: str):
    """Add ``out``: the single long field of a framed record ``{n: long}``; null unless exact."""
    df = with_varint(df, payload, 6, "_l")
    p, k = F.col(payload), F.col("_l_len")
    ok = framed_header_ok(p, expect_id) & (F.octet_length(p) == F.lit(5) + k)
    return df.withColumn(out, F.when(ok, F.col("_l_val"))).drop("_l_len", "_l_val")
