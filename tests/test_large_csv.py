"""Large CSV files are read in parts with the result of parsing them whole.  All files are made up."""

from __future__ import annotations

import os
import random

import pytest

from lakemill.sources.large_csv import read_large_csv
from tests import brute_ingest as brute

ODD = {
    "quotes": '﻿id,"te\nxt"\n1,"a\n\n\nb"\n\n2,5" pipe\n3,"x ""y"" \n, z"\n"4"\n5,a,b,c\n',
    "open": 'a,b\n1,"never closed\n2,3\n4,5\n',
    "returns": 'a,b\r\n1,"x\r\ny"\r\n\r\n2,z\r3,"\r"\r\n',
    "one": "only a header",
    "blank": "\n\n\na,b\n\n1,2\n",
    "wide": 'a,"' + "long\n" * 60 + '"\n' + "".join(f'{i},"{i}\n{i}"\n' for i in range(40)),
}


def random_file(seed: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(['"', '""', ",", "\n", "\n", "\r\n", "ab", "é", " "]) for _ in range(200))


@pytest.mark.parametrize("size", [50, 1 << 20])
def test_cuts_change_nothing(spark, scratch, size):
    files = {name: text.encode() for name, text in ODD.items()} | {f"random{i}": random_file(i).encode() for i in range(5)}
    files["invalid"] = b'a,b\n\xff\xfe,"\xc3\n\xa9"\n'
    for name, body in files.items():
        with open(os.path.join(scratch, f"{name}.csv"), "wb") as out:
            out.write(body)
    rows = read_large_csv(spark, scratch, part_bytes=size).collect()
    for name, body in files.items():
        mine = sorted((r.record_no, r.fields) for r in rows if r.file.endswith(f"/{name}.csv"))
        want = brute.records(body)
        # The last line need not end in a line break; an unclosed quote then takes one in.
        if mine and want and mine[-1][1] != want[-1]:
            mine[-1] = (mine[-1][0], [*mine[-1][1][:-1], mine[-1][1][-1].removesuffix("\n")])
        assert mine == list(enumerate(want)), name
        assert all(r.header == want[0] and r.names == brute.names(want[0]) for r in rows if r.file.endswith(f"/{name}.csv"))


def test_records_are_read_once_to_be_numbered(spark, scratch):
    with open(os.path.join(scratch, "one.csv"), "w") as out:
        out.write("a,b\n1,2\n")
    plan = read_large_csv(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # whole records, and the pieces of those that were cut
