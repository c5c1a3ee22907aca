"""Averages that give the same bits however rows are split."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from deckwatch.operators.exact import finished_stats, merge_stats, partial_stats

VALUES = {
    "tenths": [0.1] * 3,
    "cancelling": [1e300, 5.0, -1e300, 1e-300],
    "tiny": [5e-324, 1e-310, 2.2e-308, -1e-320],
    "mixed": [random.Random(4).uniform(-1, 1) * 10 ** random.Random(i).randint(-30, 30) for i in range(300)],
    "powers": [2.0 ** e for e in range(-40, 60)],
    "none": [None, math.nan],
    "some": [None, math.nan, 2.5],
    "zero": [0.0, -0.0],
}


@pytest.fixture(scope="module")
def rows(spark):
    made = [(key, value) for key, values in VALUES.items() for value in values]
    random.Random(1).shuffle(made)
    return spark.createDataFrame(made, "key string, value double")


def bits(stats):
    return {r.key: (r.readings, *(None if v is None else v.hex() for v in (r.avg_value, r.min_value, r.max_value)))
            for r in stats.collect()}


def test_average_is_that_of_exact_arithmetic(rows):
    found = {r.key: r for r in finished_stats(partial_stats(rows, ["key"]), ["key"]).collect()}
    for key, values in VALUES.items():
        real = [v for v in values if v is not None and not math.isnan(v)]
        row = found[key]
        assert row.readings == len(values)
        if not real:
            assert (row.avg_value, row.min_value, row.max_value) == (None, None, None)
            continue
        exact = float(sum(map(Fraction, real)) / len(real))
        assert math.isclose(row.avg_value, exact, rel_tol=1e-15, abs_tol=5e-324)
        assert row.min_value <= row.avg_value <= row.max_value


def test_bits_do_not_depend_on_partitions_or_batches(rows):
    whole = bits(finished_stats(partial_stats(rows.coalesce(1), ["key"]), ["key"]))
    assert bits(finished_stats(partial_stats(rows.repartition(7), ["key"]), ["key"])) == whole
    even = F.pmod(F.hash("value"), F.lit(2)) == 0
    batches = [partial_stats(rows.where(F.coalesce(side, F.lit(False))), ["key"]) for side in (even, ~even)]
    assert bits(finished_stats(merge_stats(batches[0].unionByName(batches[1]), ["key"]), ["key"])) == whole
