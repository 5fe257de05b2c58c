"""A row-by-row replay of the change log in plain Python, used as the expected answer.

It reads the Parquet files with pyarrow and applies the documented rules one
message at a time, with no Spark involved, so it checks the distributed
merge (winners, deletes, conforming and hashing) independently.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pyarrow.parquet as pq

from bronzeline.sources import avro

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
SEOUL_OFFSET = dt.timedelta(hours=9)  # Asia/Seoul has had no daylight saving since 1988


def micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def read(path):
    return pq.read_table(path).to_pylist()


def registry(tables_dir):
    return {r["schema_id"]: r["schema_text"] for r in read(f"{tables_dir}/schema_registry.parquet")}


def decode_messages(tables_dir, topic):
    """Valid messages of ``topic`` as dicts, exact copies once."""
    reg = registry(tables_dir)
    readers = {}
    seen = set()
    out = []
    for r in read(f"{tables_dir}/change_records.parquet"):
        if r["topic"] != topic or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        v = r["value"]
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in reg:
            continue
        if sid not in readers:
            readers[sid] = avro.compile_reader(avro.parse_schema(reg[sid]))
        try:
            env = readers[sid](v[5:])
        except avro.AvroDecodeError:
            continue
        key = None
        k = r["key"]
        if k is not None and len(k) >= 5 and k[0] == 0 and int.from_bytes(k[1:5], "big") in reg:
            kid = int.from_bytes(k[1:5], "big")
            try:
                key = avro.compile_reader(avro.parse_schema(reg[kid]))(k[5:])
            except avro.AvroDecodeError:
                key = None
        image = env["before"] if env["op"] == "d" else env["after"]
        broker = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC)
        out.append({"partition": r["partition"], "offset": r["offset"], "op": env["op"],
                    "broker_ms": micros(broker) // 1000,
                    "ts_ms": env["ts_ms"], "key": key, "image": image,
                    "before": env["before"], "after": env["after"], "bytes": (r["key"], v)})
    return out


def conform_lower(image: dict) -> dict:
    """A tb_lower image decoded to lake values (timestamps as epoch microseconds)."""
    g = image.get
    def wall(us):
        return None if us is None else micros(EPOCH + dt.timedelta(microseconds=us) - SEOUL_OFFSET)
    zoned = g("update_timestamp")
    return {
        "id": g("id"), "char36": g("char36"), "varchar36": g("varchar36"), "integer1": g("integer1"),
        "integer2": g("integer2"), "unsigned_int": g("unsigned_int"), "float1": g("float1"),
        "double1": g("double1"), "decimal1": g("decimal1"), "boolean1": g("boolean1"),
        "blob1": g("blob1"), "text1": g("text1"),
        "date1": None if g("date1") is None else dt.date(1970, 1, 1) + dt.timedelta(days=g("date1")),
        "time1": g("time1"),
        "datetime1": wall(None if g("datetime1") is None else g("datetime1") * 1000),
        "create_datetime": wall(g("create_datetime")),
        "update_timestamp": None if zoned is None else micros(
            dt.datetime.fromisoformat(zoned.replace("Z", "+00:00"))),
    }


def replay_lower(tables_dir, load_time: dt.datetime, order="offset"):
    """Bronze tb_lower after applying every change, one message at a time."""
    state = {}
    for r in read(f"{tables_dir}/tb_lower.parquet"):
        row = {k: (micros(v.replace(tzinfo=UTC) if v.tzinfo is None else v)
                   if isinstance(v, dt.datetime) else v) for k, v in r.items()}
        row["last_applied_date"] = micros(load_time)
        state[row["id"]] = row
    msgs = decode_messages(tables_dir, "local.store.tb_lower")
    if order == "offset":
        def seq(m):
            return (m["offset"], m["partition"])
    else:
        def seq(m):
            return (m["ts_ms"] if m["ts_ms"] is not None else -(1 << 62), m["offset"], m["partition"])
    latest = {}
    for m in msgs:
        ident = (m["key"] or {}).get("id")
        if ident is None:
            ident = (m["image"] or {}).get("id")
        if ident not in latest or seq(m) > seq(latest[ident]):
            latest[ident] = m
    for ident, m in latest.items():
        if m["op"] is None:
            continue
        if m["op"] == "d":
            state.pop(ident, None)
            continue
        row = conform_lower(m["image"] or {})
        row["id"] = ident
        row["last_applied_date"] = m["ts_ms"] * 1000
        state[ident] = row
    for row in state.values():
        row["id_iceberg"] = hashlib.md5(str(row["id"]).encode()).hexdigest()
        if isinstance(row.get("decimal1"), Decimal):
            row["decimal1"] = row["decimal1"].quantize(Decimal("0.00000001"))
        if isinstance(row.get("time1"), dt.datetime):
            row["time1"] = micros(row["time1"].replace(tzinfo=UTC))
    return state


def conform_image(image: dict, target: dict) -> dict:
    """An image decoded onto ``target`` (column name to Spark type name), case kept."""
    out = {}
    for name, kind in target.items():
        v = image.get(name)
        if v is None:
            out[name] = None
        elif kind == "date":
            out[name] = dt.date(1970, 1, 1) + dt.timedelta(days=v)
        elif name.lower() == "time1":
            out[name] = v
        elif name.lower() == "datetime1":
            out[name] = micros(EPOCH + dt.timedelta(milliseconds=v) - SEOUL_OFFSET)
        elif name.lower() == "create_datetime":
            out[name] = micros(EPOCH + dt.timedelta(microseconds=v) - SEOUL_OFFSET)
        elif name.lower() == "update_timestamp":
            out[name] = micros(dt.datetime.fromisoformat(v.replace("Z", "+00:00")))
        elif isinstance(v, Decimal):
            out[name] = v.quantize(Decimal("0.00000001"))
        else:
            out[name] = v
    return out


def replay_composite(tables_dir, load_time: dt.datetime, upserts=True, deletes=True):
    """Bronze TB_COMPOSITE_KEY after applying the chosen kinds of winning change."""
    keys = ("id", "DATE1", "integer1", "char36")
    table = pq.read_table(f"{tables_dir}/tb_composite_key.parquet")
    target = {f.name: ("date" if str(f.type) == "date32[day]" else str(f.type)) for f in table.schema}
    state = {}
    for r in table.to_pylist():
        row = {k: (micros(v.replace(tzinfo=UTC) if v.tzinfo is None else v)
                   if isinstance(v, dt.datetime) else v) for k, v in r.items()}
        row["last_applied_date"] = micros(load_time)
        state[tuple(row[k] for k in keys)] = row
    latest = {}
    for m in decode_messages(tables_dir, "local.store.TB_COMPOSITE_KEY"):
        src = m["key"] or m["image"] or {}
        key = (src.get("id"), dt.date(1970, 1, 1) + dt.timedelta(days=src["DATE1"]),
               src.get("integer1"), src.get("char36"))
        if key not in latest or m["offset"] > latest[key]["offset"]:
            latest[key] = m
    for key, m in latest.items():
        if m["op"] == "d":
            if deletes:
                state.pop(key, None)
        elif m["op"] is not None and upserts:
            row = conform_image(m["image"] or {}, target)
            row.update(dict(zip(keys, key)))
            row["last_applied_date"] = m["ts_ms"] * 1000
            state[key] = row
    for key, row in state.items():
        text = "|".join([str(key[0]), key[1].isoformat(), str(key[2]), key[3]])
        row["id_iceberg"] = hashlib.md5(text.encode()).hexdigest()
        if isinstance(row.get("decimal1"), Decimal):
            row["decimal1"] = row["decimal1"].quantize(Decimal("0.00000001"))
    return state
