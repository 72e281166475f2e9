"""A plain-Python statement of the ingest rules, for checking the Spark jobs on small inputs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import sys
import urllib.parse

_SPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def records(body: bytes) -> list[list[str]]:
    text = body.decode("utf-8", errors="replace")
    text = text[1:] if text.startswith("\ufeff") else text
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def names(header: list[str]) -> list[str]:
    given: list[str] = []
    for pos, raw in enumerate(header):
        name = re.sub(r"[^0-9a-z]+", "_", raw.strip(_SPACE).lower()).strip("_") or f"column_{pos}"
        if name in given:
            k = 2
            while f"{name}_{k}" in given:
                k += 1
            name = f"{name}_{k}"
        given.append(name)
    return given


def clean(value):
    if value is None:
        return None
    v = value.strip(_SPACE)
    return v or None


def convert(body: bytes) -> list[dict]:
    recs = records(body)
    if not recs:
        return []
    cols = names(recs[0])
    return [{c: clean(r[i] if i < len(r) else None) for i, c in enumerate(cols)} for r in recs[1:]]


def stem_and_folders(key: str) -> str:
    folders, _, name = key.rpartition("/")
    i = name.rfind(".")
    stem = name[:i] if 0 < i < len(name) - 1 else name
    return f"processed/{folders}/{stem}_" if folders else f"processed/{stem}_"


def decode(key: str) -> str:
    return urllib.parse.unquote_plus(key)


def as_json(record: str) -> dict:
    return json.loads(record)


def named_versions(uploads, events):
    """The upload that each record of each readable event names, with its key."""
    versions = {}
    for u in uploads:
        if u.object_key.endswith(".csv") and not u.object_key.startswith("processed/"):
            versions.setdefault(u.object_key, []).append((u.uploaded_at, u.upload_id, u.body))
    for payload in {e.payload for e in events}:
        try:
            records_ = json.loads(payload)["Records"]
        except (ValueError, KeyError, TypeError):
            continue
        for record in records_:
            key = urllib.parse.unquote_plus(record["s3"]["object"]["key"])
            when = dt.datetime.fromisoformat(record["eventTime"]).astimezone().replace(tzinfo=None)
            past = [v for v in versions.get(key, []) if v[0] <= when]
            if past:
                yield key, max(past)


def current_versions(uploads, events):
    """Each key's latest named upload: its id and body."""
    latest = {}
    for key, version in named_versions(uploads, events):
        latest[key] = max(version, latest.get(key, version))
    return {key: version[1:] for key, version in latest.items()}
