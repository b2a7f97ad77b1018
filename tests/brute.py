"""Plain-Python statements of the curation and feed rules, row by row.

They serve as slow, obviously-correct versions to test the Spark jobs
against; nothing here runs inside the jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MIN_S, MAX_S = -62135596800, 253402300799
_INT_TEXT = re.compile(r"[+-]?[0-9]+")
EPOCH = dt.datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def load_json(text):
    """Exactly one JSON value (NaN/Infinity refused), or raise."""
    return json.loads(text, parse_constant=_reject_constant)


def truthy(v) -> bool:
    return bool(v)


def seconds_of(t):
    if isinstance(t, bool):
        s = int(t)
    elif isinstance(t, int):
        s = t
    elif isinstance(t, float):
        if t != t or t in (float("inf"), float("-inf")):
            return None
        s = int(t)
    elif isinstance(t, str) and _INT_TEXT.fullmatch(t):
        s = int(t)
    else:
        return None
    return s if MIN_S <= s <= MAX_S else None


def text_or_json(v):
    """Text as it is, True or False, or any other value as JSON."""
    return str(v) if isinstance(v, (str, bool)) else json.dumps(v)


def curate_message(value):
    """('reason', None) for a rejected message, or (None, lake row tuple)."""
    if value is None:
        return "not_json", None
    try:
        obj = load_json(value)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if any(obj.get(k) is None for k in ("wiki", "type", "timestamp")):
        return "missing_field", None
    s = seconds_of(obj["timestamp"])
    if s is None:
        return "bad_timestamp", None
    ts = EPOCH + dt.timedelta(seconds=s)
    ns = obj.get("namespace")
    if isinstance(ns, bool) or not isinstance(ns, (int, float)) or ns in (float("inf"), float("-inf")):
        ns = None
    else:
        ns = int(ns)
        if not -(2 ** 31) <= ns < 2 ** 31:
            ns = None
    user = obj.get("user")
    title = obj.get("title")
    return None, (
        ts, text_or_json(obj["wiki"]), text_or_json(obj["type"]),
        user if isinstance(user, str) else None,
        truthy(obj.get("bot")),
        title if isinstance(title, str) else None,
        ns, f"{ts.year:04d}-{ts.month:02d}-{ts.day:02d}", f"{ts.hour:02d}",
    )


def feed_payload(line):
    """The JSON value a captured line yields, or None."""
    s = line.strip()
    if not s.startswith("data:"):
        return None
    rest = s[len("data:"):].strip()
    try:
        v = load_json(rest)
    except (ValueError, RecursionError):
        return None
    return v if truthy(v) else None
