"""Randomised comparisons of the Spark expressions with plain Python on odd inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from lakemill.operators import ingest
from lakemill.operators.validation import parse_number
from tests import brute_ingest as brute

# Made-up characters for the generated inputs: letters of both cases, digits, separators,
# Unicode space and digits, and punctuation that header and number rules treat specially.
HEADER_ALPHABET = list("aAbBzZ09_ -.%#") + ["\t", "\u00a0", "\u3000", "é", "\u0130", "\x1c", "K"]
NUMBER_ALPHABET = list("0123456789+-._eE ") + ["\u0663", "\u0967", "\u00a0", "n", "a", "i", "f", ",", "x"]


def _header(rng: random.Random) -> list[str]:
    base = ["".join(rng.choice(HEADER_ALPHABET) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]
    # Force collisions: repeat some names, some in another case, some with a suffix.
    for _ in range(rng.randint(0, 3)):
        pick = rng.choice(base)
        base.append(rng.choice([pick, pick.upper(), pick + "_2", pick + " "]))
    return base


def test_header_names_match_python(spark):
    rng = random.Random(7)
    headers = [_header(rng) for _ in range(400)]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h array<string>")
    got = {r.i: r.n for r in df.select("i", ingest.normalise_names(F.col("h")).alias("n")).collect()}
    for i, h in enumerate(headers):
        assert got[i] == brute.names(h), h
        assert len(set(got[i])) == len(got[i])


def _python_number(text: str):
    try:
        value = float(text)
    except ValueError:
        return None
    if math.isnan(value) or (math.isinf(value) and text.strip().lstrip("+-").lower() in ("inf", "infinity")):
        return None
    return value


def test_numbers_parse_like_python(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(NUMBER_ALPHABET) for _ in range(rng.randint(0, 7))) for _ in range(2000)]
    texts += ["nan", "-Infinity", "inf", "1_000", "1__0", "_1", "1_", "5.", ".5", ".", "1e5", "1e", "\u0663.5",
              " 7 ", "1e999", "0x10", "1.5d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_number(t), repr(t)


CELL_PARTS = ["a", "b c", ",", '"', '""', "\n", "\r\n", " ", "\t", "\u00a0", "NA", "0", "é", ""]


def _body(rng: random.Random) -> bytes:
    def cell():
        text = "".join(rng.choice(CELL_PARTS) for _ in range(rng.randint(0, 3)))
        if any(ch in text for ch in ',"\n\r') or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    width = rng.randint(1, 5)
    lines = []
    for _ in range(rng.randint(0, 12)):
        if rng.random() < 0.1:
            lines.append("")  # a blank line
            continue
        lines.append(",".join(cell() for _ in range(max(1, width + rng.choice([-1, 0, 0, 0, 1])))))
    text = ("\ufeff" if rng.random() < 0.3 else "") + rng.choice(["\n", "\r\n"]).join(lines)
    return text.encode()


def test_random_bodies_convert_like_python(spark):
    rng = random.Random(3)
    bodies = [_body(rng) for _ in range(150)]
    t0 = dt.datetime(2026, 8, 3, tzinfo=dt.timezone.utc)
    rows = [(i, "b", f"in/f{i}.csv", t0, len(b), b) for i, b in enumerate(bodies)]
    objs = spark.createDataFrame(
        rows, "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")
    got: dict = {}
    for r in ingest.converted_records(ingest.parsed_versions(objs)).collect():
        got.setdefault(r.upload_id, {})[r.record_no] = json.loads(r.record)
    for i, body in enumerate(bodies):
        want = brute.convert(body)
        have = got.get(i, {})
        assert [have[n] for n in sorted(have)] == want, body
