"""Line splitting and user-line validation against plain-Python versions of
the same rules, on many generated lines (made up for the test)."""

import random
import re

from tessera.sources.lines import parse_user_lines, split_fields

PIECES = ["", "1", "17", "-3", "+4", "x", "F", "M", "25", "03417", "12345-6789", " 5", "5 ",
          "99999999999", "9999999999999999999999", "a:b", ":", "東京", "0"]
EDGES = ["", " ", "\t", "\r", " \r", "\r\n"]


def generated_lines(n=600, seed=5):
    rnd = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = [rnd.choice(PIECES) for _ in range(rnd.choice([0, 1, 4, 5, 5, 5, 6]))]
        lines.append(rnd.choice(EDGES) + "::".join(fields) + rnd.choice(EDGES))
    return lines


def python_fields(line):
    return line.split("::")


def python_user(line):
    text = line.strip(" \t\r\n\f")
    f = text.split("::")
    if len(f) != 5 or f[1] == "":
        return None

    def integer(s, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    uid, age, occ = integer(f[0], 64), integer(f[2], 32), integer(f[3], 32)
    if uid is None or age is None or occ is None:
        return None
    return (uid, f[1], age, occ, f[4])


def test_split_matches_python(spark):
    lines = generated_lines()
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r.f) for r in df.select(split_fields("line", "::").alias("f")).collect()]
    assert got == [tuple(python_fields(x)) for x in lines]


def test_user_validation_matches_python(spark):
    lines = generated_lines(seed=9)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.user_id, r.gender, r.age, r.occupation, r.zip) if r.valid else None
           for r in parse_user_lines(df).collect()]
    expected = [python_user(x) for x in lines]
    assert got == expected
    assert any(e is not None for e in expected) and any(e is None for e in expected)
