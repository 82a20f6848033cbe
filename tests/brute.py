"""Straightforward single-process versions of the topic and lookup jobs,
written from the rules in the library docstrings, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

from arenalytics.schemas import MATCH_FIELDS, PLAYER_FIELDS

UTC = dt.timezone.utc


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def decode(value: bytes | None):
    """(text or None, is_valid_utf8)"""
    if value is None:
        return None, False
    try:
        return value.decode("utf-8"), True
    except UnicodeDecodeError:
        return value.decode("utf-8", errors="replace"), False


def as_object(value: bytes | None):
    text, ok = decode(value)
    if not ok or text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _iso(v: str):
    s = v.replace("Z", "+00:00")
    d = dt.datetime.fromisoformat(s)
    if d.tzinfo is None:
        d = d.replace(tzinfo=UTC)
    return d.astimezone(UTC).replace(tzinfo=None)


def convert(v, kind: str):
    """(value, ok) of a JSON value read as a column of the given type."""
    if v is None:
        return None, True
    if kind == "string":
        if isinstance(v, str):
            return v, True
        if isinstance(v, bool):
            return ("true" if v else "false"), True
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":")), True
        return str(v), True
    if kind in ("int", "bigint"):
        if isinstance(v, bool) or not isinstance(v, int):
            return None, False
        lim = 2**31 if kind == "int" else 2**63
        return (v, True) if -lim <= v < lim else (None, False)
    if kind == "double":
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None, False
        return float(v), True
    if kind == "boolean":
        return (v, True) if isinstance(v, bool) else (None, False)
    if kind == "timestamp":
        if not isinstance(v, str):
            return None, False
        try:
            return _iso(v), True
        except ValueError:
            return None, False
    raise ValueError(kind)


def kind_of(dtype) -> str:
    return {"StringType()": "string", "IntegerType()": "int", "LongType()": "bigint", "DoubleType()": "double",
            "BooleanType()": "boolean", "TimestampType()": "timestamp"}[repr(dtype)]


def typed_record(obj: dict, fields) -> tuple[dict, bool]:
    out, mistyped = {}, False
    for name, dtype in fields:
        val, ok = convert(obj.get(name), kind_of(dtype))
        out[name] = val
        mistyped |= not ok
    return out, mistyped


def reason(value: bytes | None, fields, key: str):
    text, ok = decode(value)
    if value is None or re.fullmatch(r"\s*", text or ""):
        return "empty"
    obj = as_object(value)
    if obj is None:
        return "malformed"
    rec, mistyped = typed_record(obj, fields)
    if mistyped:
        return "malformed"
    if rec[key] in (None, ""):
        return "missing_key"
    return None


def quarantine(root: str) -> list[tuple]:
    out = []
    for r in rows(root, "topic_log"):
        if r["topic"] == "match-updates":
            why = reason(r["value"], MATCH_FIELDS, "match_id")
        elif r["topic"] == "profile-updates":
            why = reason(r["value"], PLAYER_FIELDS, "player_id")
        else:
            continue
        if why:
            out.append((r["topic"], r["partition"], r["offset"], decode(r["value"])[0], why))
    return out


def parse(root: str, topic: str, fields) -> list[tuple]:
    out = []
    for r in rows(root, "topic_log"):
        if r["topic"] != topic:
            continue
        obj = as_object(r["value"])
        if obj is None:
            continue
        rec, _ = typed_record(obj, fields)
        ts = r["timestamp"].astimezone(UTC).replace(tzinfo=None)
        out.append(tuple(rec[n] for n, _ in fields) + (ts, r["partition"], r["offset"]))
    return out


def payloads(root: str, drop_tests: bool = True) -> list[tuple[dict, dict]]:
    out = []
    for r in rows(root, "topic_log"):
        if r["topic"] != "api-matches":
            continue
        obj = as_object(r["value"])
        if obj is None:
            continue
        meta = obj.get("metadata") if isinstance(obj.get("metadata"), dict) else {}
        mid = meta.get("matchId")
        mid = None if mid is None else convert(mid, "string")[0]
        test = obj.get("test") is True or (mid is not None and mid.startswith("TEST"))
        if drop_tests and test:
            continue
        out.append((r, obj))
    return out


def _ms(v):
    if v is None or v == 0:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def bround2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def flatten(root: str) -> list[tuple]:
    out = []
    for r, obj in payloads(root):
        meta = obj.get("metadata") or {}
        info = obj.get("info") or {}
        parts = info.get("participants") or []

        def text(v):
            return "N/A" if v is None else convert(v, "string")[0]

        if parts:
            k = sum(p.get("kills") or 0 for p in parts)
            d = sum(p.get("deaths") or 0 for p in parts)
            a = sum(p.get("assists") or 0 for p in parts)
            kda = bround2((k + a) / max(d, 1))
        else:
            k = d = a = kda = None
        out.append((
            r["partition"], r["offset"], text(meta.get("matchId")), text(info.get("gameId")),
            text(info.get("gameMode")), text(info.get("gameType")), text(info.get("gameVersion")),
            text(info.get("mapId")), info.get("gameDuration") or 0, len(parts),
            _ms(info.get("gameStartTimestamp")), _ms(info.get("gameEndTimestamp")), k, d, a, kda,
        ))
    return out


def normalize(root: str) -> list[tuple]:
    out = []
    for r, obj in payloads(root):
        meta = obj.get("metadata") or {}
        info = obj.get("info") or {}
        parts = info.get("participants") or []
        h = len(parts) // 2
        blue, red = parts[:h], parts[h:]

        def kills(side):
            return sum(p.get("kills") or 0 for p in side) if side else None

        winner = "Blue" if blue and blue[0].get("win") is True else ("Red" if red and red[0].get("win") is True else None)
        status = "finished" if any(p.get("win") is True for p in parts) else "live"
        gid = info.get("gameId")
        ts = r["timestamp"].astimezone(UTC).replace(tzinfo=None)
        rec = {
            "match_id": meta.get("matchId"), "game_id": None if gid is None else convert(gid, "string")[0],
            "game_version": info.get("gameVersion"), "team_1_name": "Blue", "team_2_name": "Red",
            "winner_name": winner, "match_duration": info.get("gameDuration"), "team_1_kills": kills(blue),
            "team_2_kills": kills(red), "status": status, "started_at": _ms(info.get("gameStartTimestamp")),
            "finished_at": _ms(info.get("gameEndTimestamp")),
            "ingestion_timestamp": int((r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(milliseconds=1)),
        }
        out.append((r["partition"], r["offset"]) + tuple(rec.get(n) for n, _ in MATCH_FIELDS))
    return out


def latest_accounts(root: str) -> dict:
    acc = {}
    for a in rows(root, "account_lookups"):
        cur = acc.get(a["puuid"])
        if cur is None or (a["fetched_at"], a["game_name"], a["tag_line"]) > (cur["fetched_at"], cur["game_name"], cur["tag_line"]):
            acc[a["puuid"]] = a
    return acc


def resolve(root: str) -> list[tuple]:
    acc = latest_accounts(root).values()
    out = []
    for r in rows(root, "handle_requests"):
        h = r["handle"]
        if h is None:
            continue
        if "#" in h:
            name, tag = h.split("#", 1)
            cands = [a["puuid"] for a in acc if a["game_name"] == name and a["tag_line"] == tag]
        else:
            cands = [a["puuid"] for a in acc if a["legacy_name"] == h]
            if not cands:
                cands = [a["puuid"] for a in acc if a["game_name"] == h and a["tag_line"] == "NA1"]
        out.append((r["request_id"], h, min(cands) if cands else None))
    return out


def progress_reports(root: str) -> list[dict]:
    out = []
    for r in rows(root, "stream_progress"):
        p = json.loads(r["progress"])
        out.append({"query_name": r["query_name"], "logged_at": r["logged_at"].astimezone(UTC).replace(tzinfo=None), "p": p})
    return out


def is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
