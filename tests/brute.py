"""Plain-Python versions of the rules, row by row, to check the Spark plans against.

Deliberately naive: dictionaries, loops and the standard library only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

UTC = dt.timezone.utc
METRICS = ("temperature_c", "humidity", "pressure_mb", "wind_kph")
RANGES = {"1h": 60, "24h": 1440, "7d": 10080, "30d": 43200}

_STRICT = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?",
                     re.ASCII)
_LIVE = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?",
                   re.ASCII)
_DECIMAL = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*", re.ASCII)


def _instant(text, pattern):
    if not isinstance(text, str):
        return None
    m = pattern.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "").ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes >= 60 or hours * 60 + minutes >= 24 * 60:  # an offset is less than a day
            return None
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return t


def strict_instant(text):
    return _instant(text, _STRICT)


def live_instant(text):
    return _instant(text, _LIVE)


def decimal(text):
    if not isinstance(text, str):
        return None
    m = _DECIMAL.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def load_object(value):
    """The payload as a dict, or None when it is not one JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if _is_number(x):
        return repr(x) if isinstance(x, float) else str(x)
    return json.dumps(x)


def stream_readings(messages):
    """messages: iterable of (partition, offset, arrival, value) -> list of reading dicts."""
    out = []
    for partition, offset, arrival, value in messages:
        obj = load_object(value)
        if obj is None:
            continue
        ts = strict_instant(_text(obj.get("timestamp")))
        if ts is None:
            continue

        def num(k):
            x = obj.get(k)
            if not _is_number(x) or (isinstance(x, float) and math.isnan(x)):
                return None
            return float(x)

        out.append(dict(partition=partition, offset=offset, arrival=utc(arrival), timestamp=ts,
                        location=_text(obj.get("location")),
                        **{m: num(m) for m in METRICS}, condition=_text(obj.get("condition"))))
    return out


def live_readings(messages, as_of):
    out = []
    for partition, offset, arrival, value in messages:
        obj = load_object(value)
        if obj is None or "timestamp" not in obj or "location" not in obj:
            continue
        raw = obj["timestamp"]
        if raw is None:
            ts = as_of
        elif isinstance(raw, str):
            ts = live_instant(raw) or as_of
        else:
            continue
        row = dict(partition=partition, offset=offset, arrival=utc(arrival), timestamp=ts,
                   location=_text(obj["location"]))
        ok = True
        for m in METRICS:
            if m not in obj:
                row[m] = 0.0
                continue
            x = obj[m]
            if _is_number(x) and math.isfinite(float(x)):
                row[m] = float(x)
            elif isinstance(x, str) and decimal(x) is not None:
                row[m] = decimal(x)
            else:
                ok = False
        if not ok:
            continue
        row["condition"] = "" if "condition" not in obj else _text(obj["condition"])
        out.append(row)
    return out


def newest_key(r):
    return (r["timestamp"], r["arrival"], r["partition"], r["offset"])


def latest_per_location(live):
    best = {}
    for r in live:
        if r["location"] is None:
            continue
        cur = best.get(r["location"])
        if cur is None or newest_key(r) > newest_key(cur):
            best[r["location"]] = r
    return best


def last_condition(live):
    best = {}
    seen = set()
    for r in live:
        if r["location"] is None:
            continue
        seen.add(r["location"])
        if r["condition"] is None:
            continue
        cur = best.get(r["location"])
        if cur is None or newest_key(r) > newest_key(cur):
            best[r["location"]] = r
    return {loc: (best[loc]["condition"] if loc in best else None) for loc in seen}


def condition_class(text):
    low = (text or "").lower()
    for name, words, icon in (("clear", ("sun", "clear"), "\u2600\ufe0f"), ("cloud", ("cloud",), "\u2601\ufe0f"),
                              ("rain", ("rain",), "\U0001F327\ufe0f"), ("storm", ("storm", "thunder"), "\u26c8\ufe0f"),
                              ("wind", ("wind",), "\U0001F4A8")):
        if any(w in low for w in words):
            return name, icon
    return "default", "\U0001F30D"


def prevailing(live, watch_names):
    conds = last_condition([r for r in live if r["location"] in watch_names])
    votes = {}
    for c in conds.values():
        if c is not None:
            votes[c] = votes.get(c, 0) + 1
    if not votes:
        return ""
    return sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def live_alerts(latest_rows, positions):
    """latest_rows: location -> row; positions: location -> watch position."""
    out = []
    for loc, r in latest_rows.items():
        if loc not in positions:
            continue
        hi = r["temperature_c"] + 0.2 * (r["humidity"] * 0.1)
        if hi > 40:
            out.append((positions[loc], loc, 1, f"\U0001F525 Extreme Heat Index: {hi:.1f}°C"))
        if r["pressure_mb"] < 995:
            out.append((positions[loc], loc, 2, f"\u26c8\ufe0f Storm Warning: Low Pressure {r['pressure_mb']!r} mb"))
        if r["wind_kph"] > 40:
            out.append((positions[loc], loc, 3, f"\U0001F4A8 Strong Winds: {r['wind_kph']!r} kph"))
    return sorted(out, key=lambda a: (a[0], a[2]))


def stream_alert(r):
    t, h, p = r["temperature_c"], r["humidity"], r["pressure_mb"]

    def gt(x, v):
        return x is not None and x > v

    def lt(x, v):
        return x is not None and x < v

    if gt(t, 40):
        kind, msg = "HIGH_TEMP", f"High temperature detected: {t!r} °C"
    elif lt(t, -5):
        kind, msg = "LOW_TEMP", f"Low temperature detected: {t!r} °C"
    elif gt(h, 95):
        kind, msg = "HIGH_HUMIDITY", f"High humidity detected: {h!r} %"
    elif lt(p, 980):
        kind, msg = "LOW_PRESSURE", f"Low pressure detected: {p!r} hPa"
    elif gt(p, 1040):
        kind, msg = "HIGH_PRESSURE", f"High pressure detected: {p!r} hPa"
    else:
        return None
    critical = gt(t, 45) or lt(t, -10) or gt(h, 98) or lt(p, 970)
    return kind, "CRITICAL" if critical else "WARNING", msg


def minute_floor(t):
    return t.replace(second=0, microsecond=0)


def windows_of(t):
    first = minute_floor(t)
    return [(first - dt.timedelta(minutes=k), first - dt.timedelta(minutes=k) + dt.timedelta(minutes=5))
            for k in range(5)]


def watermarks(readings, delay=dt.timedelta(minutes=10)):
    """(reading, watermark, dropped_windows), message by message in arrival order.

    Copies (equal arrival time, partition and offset) are not earlier than each other.
    """
    out = []
    seen = None
    ordered = sorted(readings, key=lambda r: (r["arrival"], r["partition"], r["offset"]))
    i = 0
    while i < len(ordered):
        j = i
        key = (ordered[i]["arrival"], ordered[i]["partition"], ordered[i]["offset"])
        while j < len(ordered) and (ordered[j]["arrival"], ordered[j]["partition"], ordered[j]["offset"]) == key:
            j += 1
        wm = None if seen is None else seen - delay
        for r in ordered[i:j]:
            dropped = 0 if wm is None else sum(1 for _, end in windows_of(r["timestamp"]) if end <= wm)
            out.append((r, wm, dropped))
        for r in ordered[i:j]:
            seen = r["timestamp"] if seen is None else max(seen, r["timestamp"])
        i = j
    return out


def window_stats(rows, counts=None):
    """rows: iterable of reading dicts; counts(row, window) says whether the pair counts."""
    groups = {}
    for r in rows:
        for w in windows_of(r["timestamp"]):
            if counts is not None and not counts(r, w):
                continue
            groups.setdefault((w[0], w[1], r["location"]), []).append(r)
    out = {}
    for key, rs in groups.items():
        def vals(m):
            return [x[m] for x in rs if x[m] is not None]

        t = vals("temperature_c")
        mean = sum(t) / len(t) if t else None
        sd = math.sqrt(sum((x - mean) ** 2 for x in t) / (len(t) - 1)) if len(t) > 1 else None
        stats = dict(avg_temp=mean, max_temp=max(t) if t else None, min_temp=min(t) if t else None, temp_stddev=sd,
                     reading_count=len(rs))
        for m, short in (("humidity", "humidity"), ("pressure_mb", "pressure")):
            v = vals(m)
            stats[f"avg_{short}"] = sum(v) / len(v) if v else None
            stats[f"max_{short}"] = max(v) if v else None
            stats[f"min_{short}"] = min(v) if v else None
        w = vals("wind_kph")
        stats["avg_wind"] = sum(w) / len(w) if w else None
        out[key] = stats
    return out


def clean_history(docs):
    """docs: iterable of stored-document dicts -> list of clean rows."""
    out = []
    for d in docs:
        ts = utc(d["timestamp_native"]) if d["timestamp_native"] is not None else strict_instant(d["timestamp_text"])
        if ts is None:
            continue
        metrics = {m: decimal(d[m]) for m in METRICS}
        if any(v is None for v in metrics.values()):
            continue
        out.append(dict(_id=d["_id"], timestamp=ts, location=d["location"], condition=d["condition"], **metrics))
    return out


def requests_batch(requests, clean):
    by_loc = {}
    for r in clean:
        if r["location"] is not None:
            by_loc.setdefault(r["location"], []).append(r["timestamp"])
    out = {}
    for req in requests:
        if req["time_range"] not in RANGES or not req["locations"]:
            continue
        cut = utc(req["requested_at"]) - dt.timedelta(minutes=RANGES[req["time_range"]])
        for loc in set(x for x in req["locations"] if x is not None):
            hits = [t for t in by_loc.get(loc, []) if t >= cut]
            if hits:
                out[(req["request_id"], loc)] = (len(hits), min(hits), max(hits))
    return out


def flatten(responses):
    """responses: dicts -> (readings by id, skip reasons by id)."""
    readings, skipped = {}, {}
    for r in responses:
        rid = r["response_id"]
        if r["status"] is None:
            skipped[rid] = "no_reply"
            continue
        if r["status"] != 200:
            skipped[rid] = "status"
            continue
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            skipped[rid] = "bad_json"
            continue
        loc, cur = body.get("location"), body.get("current")
        need = isinstance(loc, dict) and "name" in loc and isinstance(cur, dict) and all(
            k in cur for k in ("temp_c", "humidity", "pressure_mb", "wind_kph", "condition"))
        if not need or not isinstance(cur["condition"], dict) or "text" not in cur["condition"]:
            skipped[rid] = "missing_path"
            continue

        def num(x):
            return float(x) if _is_number(x) else None

        readings[rid] = dict(timestamp=utc(r["fetched_at"]), location=_text(loc["name"]),
                             temperature_c=num(cur["temp_c"]), humidity=num(cur["humidity"]),
                             pressure_mb=num(cur["pressure_mb"]), wind_kph=num(cur["wind_kph"]),
                             condition=_text(cur["condition"]["text"]))
    return readings, skipped
