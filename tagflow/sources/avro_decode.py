"""Decoding framed Avro payloads on the executors.

Records are read in ``mapInArrow`` tasks by a small reader that is compiled once per task
from the schema each record names. It resolves that schema against the type the caller
wants: fields are matched by name, unknown ones are skipped and missing ones take their
default, so that records of several schema versions come out as one type. A body counts
only if it is consumed exactly, which Spark's own ``from_avro`` does not check.
"""

from __future__ import annotations

import json
import struct
import sys
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors may not have this package installed: ship the code of the
# functions that run inside tasks with the tasks themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reader = Callable[[bytes, int], tuple[Any, int]]


class AvroError(ValueError):
    """A payload that does not decode completely."""


class SchemaMismatch(AvroError):
    """A writer's schema that cannot be read as the wanted type."""


# What a written type may be read as, besides itself.
PROMOTIONS = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
              "string": {"bytes"}, "bytes": {"string"}}


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    b = buf[pos]
    pos += 1
    acc, shift = b & 0x7F, 7
    while b & 0x80:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if acc >> 64 or shift > 70:
            raise AvroError("long out of range")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    value, pos = _read_long(buf, pos)
    if not -0x80000000 <= value <= 0x7FFFFFFF:
        raise AvroError("int out of range")
    return value, pos


def _read_boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    if buf[pos] > 1:
        raise AvroError("bad boolean")
    return buf[pos] == 1, pos + 1


def _read_sized(buf: bytes, pos: int, size: int) -> tuple[bytes, int]:
    if size < 0 or pos + size > len(buf):
        raise AvroError("truncated")
    return buf[pos:pos + size], pos + size


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    size, pos = _read_long(buf, pos)
    return _read_sized(buf, pos, size)


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise AvroError("truncated")
    return str(buf[pos:pos + size], "utf-8"), pos + size


def _float_reader(form: str) -> Reader:
    size = struct.calcsize(form)

    def read_float(buf, pos):
        part, pos = _read_sized(buf, pos, size)
        return struct.unpack(form, part)[0], pos
    return read_float


PRIMITIVES: dict[str, Reader] = {
    "null": lambda buf, pos: (None, pos), "boolean": _read_boolean, "int": _read_int, "long": _read_long,
    "float": _float_reader("<f"), "double": _float_reader("<d"), "bytes": _read_bytes, "string": _read_string}


def expand_names(t: Any, known: dict[str, Any] | None = None, namespace: str = "") -> Any:
    """The schema with every named type spelt out where it is used."""
    known = {} if known is None else known
    if isinstance(t, list):
        return [expand_names(b, known, namespace) for b in t]
    if isinstance(t, str):
        if t in PRIMITIVES:
            return t
        found = known.get(t if "." in t else f"{namespace}.{t}", known.get(t))
        if found is None:
            raise SchemaMismatch(f"unknown or recursive type {t}")
        return found
    kind = t["type"]
    if not isinstance(kind, str) or kind in PRIMITIVES:
        return expand_names(kind, known, namespace)
    out, namespace = dict(t), t.get("namespace", namespace)
    for inner in ("items", "values"):
        if inner in t:
            out[inner] = expand_names(t[inner], known, namespace)
    if kind == "record":
        out["fields"] = [f | {"type": expand_names(f["type"], known, namespace)} for f in t["fields"]]
    if "name" in t:
        known[t["name"] if "." in t["name"] else f"{namespace}.{t['name']}"] = out
    return out


def compile_reader(writer: Any, wanted: Any = None) -> Reader:
    """A function (buffer, position) -> (value, new position) for data written as ``writer``.

    Values have the type ``wanted``, by default the writer's own. Raises
    ``SchemaMismatch`` if the one cannot be read as the other.
    """
    writer = expand_names(writer)
    return _resolve(writer, writer if wanted is None else expand_names(wanted))


def _resolve(writer: Any, wanted: Any) -> Reader:
    if isinstance(writer, list):
        return _resolve_union([_resolve_or_fail(b, wanted) for b in writer])
    if isinstance(wanted, list):
        for branch in wanted:
            reader = _resolve_or_fail(writer, branch)
            if reader is not None:
                return reader
        raise SchemaMismatch(f"no branch for {writer}")
    kind = writer if isinstance(writer, str) else writer["type"]
    target = wanted if isinstance(wanted, str) else wanted["type"]
    if kind != target:
        return _promote(kind, target)
    if isinstance(writer, str):
        return PRIMITIVES[kind]
    if kind == "record":
        return _resolve_record(writer["fields"], wanted["fields"])
    if kind == "array":
        return _read_blocks(_resolve(writer["items"], wanted["items"]), list)
    if kind == "map":
        value = _resolve(writer["values"], wanted["values"])

        def read_entry(buf, pos):
            name, pos = _read_string(buf, pos)
            item, pos = value(buf, pos)
            return (name, item), pos
        return _read_blocks(read_entry, dict)
    if kind == "fixed" and writer["size"] == wanted["size"]:
        return lambda buf, pos: _read_sized(buf, pos, writer["size"])
    if kind == "enum":
        return _resolve_enum(writer["symbols"], wanted)
    raise SchemaMismatch(f"cannot read {writer} as {wanted}")


def _resolve_or_fail(writer: Any, wanted: Any) -> Reader | None:
    try:
        return _resolve(writer, wanted)
    except SchemaMismatch:
        return None


def _promote(kind: str, target: str) -> Reader:
    if target not in PROMOTIONS.get(kind, ()):
        raise SchemaMismatch(f"cannot read {kind} as {target}")
    if {kind, target} == {"string", "bytes"}:
        return PRIMITIVES[target]
    read, convert = PRIMITIVES[kind], int if target == "long" else float

    def read_promoted(buf, pos):
        value, pos = read(buf, pos)
        return convert(value), pos
    return read_promoted


def _resolve_union(branches: list[Reader | None]) -> Reader:
    if not any(branches):
        raise SchemaMismatch("no common branch")

    def read_union(buf, pos):
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(branches) or branches[i] is None:
            raise AvroError("bad union branch")
        return branches[i](buf, pos)
    return read_union


def _resolve_record(written: list[dict], wanted: list[dict]) -> Reader:
    targets = {f["name"]: f["type"] for f in wanted}
    steps = [(f["name"] if f["name"] in targets else None,
              _resolve(f["type"], targets.get(f["name"], f["type"]))) for f in written]
    given = {f["name"] for f in written}
    # Fields keep the order of the wanted type.
    blank = {f["name"]: None if f["name"] in given else _default(f) for f in wanted}

    def read_record(buf, pos):
        out = blank.copy()
        for name, read in steps:
            value, pos = read(buf, pos)
            if name is not None:
                out[name] = value
        return out, pos
    return read_record


def _default(field: dict) -> Any:
    if "default" not in field:
        raise SchemaMismatch(f"field {field['name']} is missing and has no default")
    kind = field["type"][0] if isinstance(field["type"], list) else field["type"]
    is_bytes = kind == "bytes" or isinstance(kind, dict) and kind["type"] == "fixed"
    return field["default"].encode("latin-1") if is_bytes else field["default"]


def _resolve_enum(symbols: list[str], wanted: dict) -> Reader:
    def read_enum(buf, pos):
        i, pos = _read_int(buf, pos)
        name = symbols[i] if 0 <= i < len(symbols) else None
        name = name if name in wanted["symbols"] else wanted.get("default")
        if name is None:
            raise AvroError("unknown symbol")
        return name, pos
    return read_enum


def _read_blocks(item: Reader, collect: Callable) -> Reader:
    def read_blocks(buf, pos):
        out = []
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                return collect(out), pos
            if n < 0:  # a negative count is followed by the block's byte size
                n = -n
                _, pos = _read_long(buf, pos)
            for _ in range(n):
                v, pos = item(buf, pos)
                out.append(v)
    return read_blocks


def decode_body(reader: Reader, body: bytes) -> Any:
    try:
        value, pos = reader(body, 0)
    except (IndexError, UnicodeDecodeError) as e:
        raise AvroError("truncated or not text") from e
    if pos != len(body):
        raise AvroError("trailing bytes")
    return value


def split_frame(payload: bytes | None) -> tuple[int | None, bytes | None]:
    """(schema id, body) of a framed payload, or (None, None) if it is not framed."""
    if payload is None or len(payload) < 5 or payload[0] != 0:
        return None, None
    return int.from_bytes(payload[1:5], "big"), payload[5:]


# ---------------------------------------------------------------- registry


def load_registry(df: DataFrame) -> dict[int, dict]:
    """Writer schemas by id from a registry table (version, schema_id, full_name, schema_json).

    The registry is configuration; each schema is read once on the driver, one
    partition at a time, so each decoding task can compile its readers.
    """
    rows = df.select("schema_id", "version", "full_name", "schema_json").dropDuplicates(["schema_id"]).toLocalIterator()
    return {int(r.schema_id): {"full_name": r.full_name, "version": r.version, "schema": json.loads(r.schema_json)}
            for r in rows}


# ---------------------------------------------------------------- Arrow jobs


def render_batches(batches: Iterator, readers: dict[int, dict]) -> Iterator:
    """mapInArrow body: render framed or plain key/value payloads as JSON text."""
    import pyarrow as pa

    compiled = {sid: compile_reader(r["schema"]) for sid, r in readers.items()}

    def render(payload, plain):
        if payload is None:
            return None, None
        sid, body = split_frame(payload)
        if not plain:
            if sid is None or sid not in compiled:
                return None, "not_framed" if sid is None else "unknown_schema"
            try:
                return json.dumps(decode_body(compiled[sid], body), ensure_ascii=False), None
            except AvroError:
                return None, "bad_body"
        return plain(payload)

    def plain_key(payload):
        try:
            return json.dumps(payload.decode("utf-8"), ensure_ascii=False), None
        except UnicodeDecodeError:
            return None, "bad_utf8"

    def plain_value(payload):
        if len(payload) != 8:
            return None, "bad_length"
        return str(int.from_bytes(payload, "big", signed=True)), None

    for rb in batches:
        keys = rb.column(rb.schema.get_field_index("key")).to_pylist()
        values = rb.column(rb.schema.get_field_index("value")).to_pylist()
        framed = rb.column(rb.schema.get_field_index("framed")).to_pylist()
        kj, vj, st = [], [], []
        for k, v, f in zip(keys, values, framed):
            k_json, k_err = render(k, None if f else plain_key)
            v_json, v_err = render(v, None if f else plain_value)
            kj.append(k_json)
            vj.append(v_json)
            errs = [e for e in (k_err and f"key_{k_err}", v_err and f"value_{v_err}") if e]
            st.append("ok" if not errs else ",".join(errs))
        cols = [rb.column(i) for i in range(rb.num_columns)]
        cols += [pa.array(kj, pa.string()), pa.array(vj, pa.string()), pa.array(st, pa.string())]
        names = list(rb.schema.names) + ["key_json", "value_json", "status"]
        yield pa.RecordBatch.from_arrays(cols, names=names)
