"""Randomised payloads decoded by Spark and by the row-by-row Python model.

Payloads are made up by hypothesis: objects with known keys of random JSON
types, nested values, NaN tokens, truncation and non-object documents.
"""

import json
import math
import os
import time
from datetime import datetime

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

import model
from deckwatch.operators import readings as rd
from deckwatch.sources.tables import MESSAGES_SCHEMA

os.environ["TZ"] = "UTC"
time.tzset()

T0 = datetime(2026, 3, 2)

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=64),
                    st.text(max_size=8))
objects = st.dictionaries(st.sampled_from(["unit", "description", "parking_lot", "floor",
                                           "section", "x"]),
                          st.one_of(scalars, st.lists(st.integers(), max_size=2)), max_size=4)
timestamps = st.one_of(st.sampled_from(["2026-03-02T10:15:00", "2026-03-02T10:15:00.5",
                                        "2026-03-02T10:15:00.123456", "yesterday", "",
                                        "2026-02-30T10:00:00", "2026-03-02 10:15:00"]),
                       scalars)
payload_objects = st.fixed_dictionaries({}, optional={
    "sensor_id": scalars, "timestamp": timestamps, "sensor_type": scalars,
    "value": st.one_of(scalars, st.just(float("nan"))), "metadata": st.one_of(objects, scalars),
    "location": st.one_of(objects, scalars), "extra": scalars})


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "truncated", "array",
                                 "scalar", "empty", "followed"]))
    if kind == "empty":
        return b""
    if kind == "array":
        return json.dumps([draw(scalars)]).encode()
    if kind == "scalar":
        return json.dumps(draw(scalars)).encode()
    text = json.dumps(draw(payload_objects))
    if kind == "followed":
        text += draw(st.text("[]{}, x1", min_size=1, max_size=6)) + draw(st.sampled_from(["}", "", "{}"]))
    if kind == "truncated":
        text = text[:draw(st.integers(1, max(1, len(text) - 1)))]
    return text.encode("utf-8")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_decode_agrees_with_model(spark, batch):
    rows = [(i, "t", 0, i, T0, p) for i, p in enumerate(batch)]
    raw = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    rejected = {r.msg_id: r.reason for r in rd.rejected_messages(raw).collect()}
    decoded = {r.msg_id: r for r in rd.decode_readings(raw).collect()}
    for i, p in enumerate(batch):
        reason, fields = model.classify(p)
        if reason is not None:
            assert rejected.get(i) == reason, (p, rejected.get(i))
            continue
        assert i in decoded, p
        got = decoded[i]
        for c in ["sensor_id", "sensor_type", "parking_lot", "floor", "section", "unit",
                  "description"]:
            assert got[c] == fields[c], (p, c)
        assert got.ts == fields["ts"], p
        v = fields["value"]
        if v is None:
            assert got.value is None
        elif math.isnan(v):
            assert math.isnan(got.value)
        else:
            assert got.value == v, (p, got.value, v)


pieces = st.sampled_from(["0", "1", "7", "12", ".", "-", "+", "e", "E", "5", " ", "\t", "\xa0",
                          "　", "\x1c", "\x85", ",", "NaN", "١", "x", " "])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(pieces, max_size=7).map("".join), min_size=30, max_size=80))
def test_number_parsing_agrees_with_model(spark, texts):
    from pyspark.sql import functions as F
    from deckwatch.functions.numbers import parse_number
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        exp = model.parse_number(t)
        if exp is None:
            assert got[i] is None, repr(t)
        else:
            assert got[i] == exp and math.copysign(1, got[i]) == math.copysign(1, exp), repr(t)
