"""Plain-Python versions of the feed jobs, computed row by row from the raw records."""

from __future__ import annotations

import json

import duckdb

from riverlake.sources.tables import table_path

_decoder = json.JSONDecoder()


def records(root: str) -> list[tuple]:
    """Distinct (topic, partition, offset) records: (topic, partition, offset, timestamp, payload bytes)."""
    rows = duckdb.sql(
        f"SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, payload FROM read_parquet('{table_path(root, 'feed_messages')}')"
    ).fetchall()
    out = {}
    for t, p, o, ts, pl in rows:
        out[(t, p, o)] = (t, p, o, ts, None if pl is None else bytes(pl))
    return list(out.values())


def first_object(text: str):
    """(object, end offset) of the first JSON object after leading white space, or (None, None)."""
    start = len(text) - len(text.lstrip(" \t\n\r"))
    try:
        value, end = _decoder.raw_decode(text, start)
    except ValueError:
        return None, None
    return (value, end) if isinstance(value, dict) else (None, None)


def reason(payload: bytes | None) -> str | None:
    if payload is None:
        return "null"
    if len(payload) == 0:
        return "empty"
    obj, _ = first_object(payload.decode("utf-8", "replace"))
    return "malformed" if obj is None else None


def title(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:] for w in s.strip(" ").lower().split(" "))


def _newest_items(recs, topic, key_of):
    best = {}
    for t, p, o, ts, pl in recs:
        if t != topic or reason(pl) is not None:
            continue
        obj, _ = first_object(pl.decode("utf-8", "replace"))
        items = obj.get("items")
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            if not isinstance(it, dict):
                continue
            k = key_of(it)
            if k is None:
                continue
            rank = (ts, p, o, pos)
            if k not in best or rank > best[k][0]:
                best[k] = (rank, it)
    return {k: v[1] for k, v in best.items()}


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


def river_levels_from_feed(root: str, k: int = 20) -> list[tuple]:
    recs = records(root)

    def station_key(it):
        i = it.get("@id")
        if not isinstance(i, str):
            return None
        sid = i.rsplit("/", 1)[-1]
        return sid or None

    stations = _newest_items(recs, "stations", station_key)
    levels = _newest_items(recs, "water-levels", lambda it: it.get("@id") if isinstance(it.get("@id"), str) else None)
    by_station = {}
    for it in levels.values():
        m = it.get("measure")
        if not isinstance(m, str):
            continue
        sid = m.rsplit("/", 1)[-1].split("-", 1)[0]
        v = it.get("value")
        by_station.setdefault(sid, []).append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    groups = {}
    for sid, it in stations.items():
        river, town = title(_text(it.get("riverName"))), title(_text(it.get("town")))
        if river is None:
            continue
        g = groups.setdefault((river, town), {"stations": set(), "levels": []})
        g["stations"].add(sid)
        g["levels"] += [v for v in by_station.get(sid, []) if v is not None]
    rows = []
    for (river, town), g in groups.items():
        lv = g["levels"]
        rows.append((river, town, len(g["stations"]), sum(lv) / len(lv) if lv else None,
                     max(lv) if lv else None, min(lv) if lv else None))
    rows.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0], r[1] is None, r[1] or ""))
    return rows[:k]


def current_warning_ids(root: str) -> list:
    """@id of each warning in force in the newest usable flood-warnings response, in item order."""
    usable = [r for r in records(root) if r[0] == "flood-warnings" and reason(r[4]) is None]
    if not usable:
        return []
    t, p, o, ts, pl = max(usable, key=lambda r: (r[3], r[1], r[2]))
    obj, _ = first_object(pl.decode("utf-8", "replace"))
    items = obj.get("items")
    live = lambda it: it["severityLevel"] in (1, 2, 3) if isinstance(it.get("severityLevel"), int) else (
        str(it.get("severity")).strip().lower() != "warning no longer in force")
    return [it.get("@id") for it in items if isinstance(it, dict) and live(it)] if isinstance(items, list) else []
