"""Property tests: exact rounding and time buckets against Python's exact arithmetic."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityledger.functions.numeric import round_ratio, truncating_mean
from cityledger.functions.time import nearest_bucket

LONGS = st.integers(min_value=-10**17, max_value=10**17)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_away(q: Fraction, scale: int) -> float:
    scaled = abs(q) * 10 ** scale
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return float((whole if q >= 0 else -whole) / Fraction(10 ** scale))


@SETTINGS
@given(st.lists(st.tuples(LONGS, LONGS.filter(lambda b: b != 0), st.integers(0, 3)), min_size=1, max_size=40))
def test_round_ratio_matches_exact_fractions(spark, cases):
    df = spark.createDataFrame(cases, "a long, b long, s int")
    got = df.select(*[F.when(F.col("s") == s, round_ratio("a", "b", s)).alias(f"r{s}") for s in range(4)]).collect()
    for (a, b, s), row in zip(cases, got):
        assert row[f"r{s}"] == _half_away(Fraction(a, b), s)


def test_extreme_operands(spark):
    big = 2**63 - 1
    # The last two scale to an integer above 2^53 that a double cannot hold exactly.
    cases = [(big, 1, 3), (-big - 1, 1, 0), (-big - 1, -1, 2), (big, big, 0), (1, -big - 1, 2),
             (50022660039881205, 1000, 3), (-50022660039881205, 1000, 3)]
    df = spark.createDataFrame(cases, "a long, b long, s int")
    got = df.select(*[F.when(F.col("s") == s, round_ratio("a", "b", s)).alias(f"r{s}") for s in range(4)]).collect()
    for (a, b, s), row in zip(cases, got):
        assert row[f"r{s}"] == _half_away(Fraction(a, b), s)
    means = spark.createDataFrame([(-big - 1, 1), (big, 2)], "t long, c long").select(truncating_mean("t", "c"))
    assert [r[0] for r in means.collect()] == [-big - 1, big // 2]


@SETTINGS
@given(st.lists(st.tuples(LONGS, LONGS.filter(lambda b: b != 0)), min_size=1, max_size=40))
def test_truncating_mean_matches_integer_division(spark, cases):
    df = spark.createDataFrame(cases, "t long, c long")
    got = [r[0] for r in df.select(truncating_mean("t", "c")).collect()]
    want = [int(Fraction(t, c)) for t, c in cases]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=-2 * 10**9, max_value=4 * 10**9), min_size=1, max_size=40))
def test_nearest_bucket_rounds_half_up(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(
        F.timestamp_add("SECOND", F.col("s"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"))
    got = [r[0] for r in df.select(nearest_bucket("ts")).collect()]
    want = [(2 * s + 300) // 600 for s in seconds]
    assert got == want
