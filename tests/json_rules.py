"""Plain-Python statement of the log staging rules, used as a brute-force check of the Spark loads."""

from __future__ import annotations

import json
import re

STAGING = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "double"),
    ("sessionId", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "int"),
]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _convert(name, kind, raw):
    """(value, failed)"""
    text = _text(raw)
    if text is None:
        return None, False
    if kind == "string":
        return text, False
    if name == "userId":
        t = text.strip(" ")
        if t == "":
            return None, False
        if re.fullmatch(r"[0-9]+", t) and int(t) < 2**31:
            return int(t), False
        return None, True
    if kind in ("int", "bigint"):
        limit = 2**31 if kind == "int" else 2**63
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit:
            return int(text), False
        return None, True
    try:
        value = float(text)
    except ValueError:
        return None, True
    if text.strip().lower() in ("nan", "inf", "-inf", "infinity", "-infinity", "+inf", "+infinity"):
        return value, False
    return value, False


def stage_line(line: str, values_of):
    """(row or None, rejects list) for one non-empty line."""
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None, [(None, line, "malformed")]
    row, rejects = [], []
    for name, kind in STAGING:
        raw = values_of(obj, name)
        value, failed = _convert(name, kind, raw)
        if failed:
            rejects.append((name, _text(raw), "conversion"))
        row.append(value)
    return (None if rejects else tuple(row)), rejects


def by_name(obj, name):
    for k, v in obj.items():
        if k.lower() == name.lower():
            return v
    return None
