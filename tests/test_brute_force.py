"""Randomised inputs checked against plain-Python versions of the same rules."""

import json
import math
import random
import re
from reelstats.sources.topic import decode_messages

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def python_rating_line(line):
    """(user, movie, rating, ts) or None, by the ingest rules."""
    fields = line.split("::")
    if len(fields) != 4:
        return None
    u, m, r, t = fields
    for f in (u, m, t):
        if not INT.fullmatch(f) or not -2**63 <= int(f) < 2**63:
            return None
    if not DEC.fullmatch(r):
        return None
    return int(u), int(m), float(r), int(t)


def random_line(rnd):
    """A made-up log line assembled from valid and broken field texts."""
    pieces = ["1", "42", "-7", "+3", "3.5", "4,5", "NaN", "1e3", " 2", "x", "", ":", "99999999999999999999",
              "0.5", "5.", ".5", "é", "::"]
    return "::".join(rnd.choice(pieces) for _ in range(rnd.choice([1, 2, 3, 4, 4, 4, 4, 5])))


def python_decode(raw):
    """(user_id, movie_id, rating, ts) or None, by the strict decoding rules."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name in ("user_id", "movie_id", "rating", "ts"):
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif name == "rating" and type(v) in (int, float):
            out.append(float(v))
        elif name != "rating" and type(v) is int and -2**63 <= v < 2**63:
            out.append(v)
        else:
            return None
    return tuple(out)


def random_message(rnd):
    """A made-up message value: JSON objects, some truncated, padded, wrapped or with a bad byte."""
    values = ["1", "-3", "2.5", "1e3", '"4"', "true", "null", "NaN", "[1]", "{}", "99999999999999999999", "0"]
    members = [f'"{k}": {rnd.choice(values)}' for k in rnd.sample(["user_id", "movie_id", "rating", "ts", "x"],
                                                                  rnd.randrange(0, 5))]
    text = "{" + ", ".join(members) + "}"
    shape = rnd.random()
    if shape < 0.05:
        text = text[: rnd.randrange(len(text))]
    elif shape < 0.08:
        text = text + " x"
    elif shape < 0.11:
        text = "[" + text + "]"
    elif shape < 0.13:
        text = "  " + text + "\n"
    data = text.encode()
    if rnd.random() < 0.03:
        data = data[:1] + b"\xff" + data[1:]
    return None if rnd.random() < 0.02 else data


def test_message_decoding_matches_python_json(spark):
    rnd = random.Random(5)
    raws = [random_message(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(raws)], "partition INT, offset BIGINT, value BINARY")
    got = {r.offset: r for r in decode_messages(df).collect()}
    for i, raw in enumerate(raws):
        expected = python_decode(raw)
        row = got[i]
        assert row.decodable == (expected is not None), raw
        if expected is not None:
            fields = (row.user_id, row.movie_id, row.rating, row.ts)
            assert all(a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))
                       for a, b in zip(fields, expected)), raw
