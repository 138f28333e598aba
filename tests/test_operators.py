"""Operators against brute-force Python versions on small rows built here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.functions.parse import parse_decimal, parse_whole_int, split_fields, strip_trailing_cr
from airlint.functions.stats import SigmaBand
from airlint.operators.sequence import number_rows
from airlint.operators.stats import group_counts, rank_by_count, sigma_outliers, top_by_count, with_global_stats


def exact_flags(counts: list[int], k: int = 2) -> list[int]:
    n, s, q = len(counts), sum(counts), sum(c * c for c in counts)
    return sorted(x for x in counts if (n * x - s) ** 2 > k * k * (n * q - s * s))


def spark_flags(spark, counts: list[int]) -> list[int]:
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "g int, c bigint")
    return sorted(r["c"] for r in sigma_outliers(df, "c").collect())


@pytest.mark.parametrize(
    "counts,flagged",
    [([], []), ([7], []), ([3, 3, 3, 3, 3, 3], []), ([1, 1, 1, 1, 6], []),
     ([1, 1, 1, 1, 3, 8], [8]), ([10, 10, 10, 10, 10, 1], [1])],
)
def test_sigma_edge_cases(spark, counts, flagged):
    assert spark_flags(spark, counts) == flagged


def test_values_on_the_bound_are_never_flagged():
    for a in range(1, 41):
        for b in range(1, 41):
            if a != b:
                # [a, a, a, a, b] puts b exactly on the two-sigma bound.
                band = SigmaBand(5, 4 * a + b, 4 * a * a + b * b)
                assert not band.is_flagged(b)
                assert not (b >= band.high_min or b <= band.low_max)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=4))
def test_cutoffs_equal_the_exact_inequality(counts, k):
    band = SigmaBand(len(counts), sum(counts), sum(c * c for c in counts), k)
    probes = set(counts) | {band.high_min, band.high_min - 1, band.low_max, band.low_max + 1}
    for x in probes:
        assert band.is_flagged(x) == (x >= band.high_min or x <= band.low_max)


def test_sigma_exact_for_huge_counts(spark):
    base = 10**15
    counts = [base] * 30 + [base + 10**9, 3 * base]
    assert spark_flags(spark, counts) == exact_flags(counts)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=60), max_size=25))
def test_sigma_matches_exact_integers(spark, counts):
    assert spark_flags(spark, counts) == exact_flags(counts)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=8), min_size=1, max_size=30))
def test_histogram_rank_equals_window_rank(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k int, c bigint")
    got = {r["k"]: (r["r"], r["d"]) for r in rank_by_count(
        rank_by_count(df, "c", "r"), "c", "d", "dense").collect()}
    distinct = sorted(set(counts), reverse=True)
    for i, c in enumerate(counts):
        assert got[i] == (1 + sum(1 for x in counts if x > c), distinct.index(c) + 1)


def test_top_by_count_breaks_ties_by_key_nulls_last(spark):
    rows = [(None, 9), (5, 9), (3, 7), (4, 7), (2, 7), (8, 1)]
    df = spark.createDataFrame(rows, "k int, c bigint")
    top = top_by_count(df, "k", "c", "r", n=4).collect()
    assert [(r["k"], r["c"], r["r"]) for r in top] == [(5, 9, 1), (None, 9, 1), (2, 7, 3), (3, 7, 3)]


def test_number_rows_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, None])
        rows.append((i, group))
    df = spark.createDataFrame(rows, "id bigint, g int").repartition(5)
    out = number_rows(df, order=["id"], groups=["g"], position="pos", group_size="size",
                      partitions=7).collect()
    by_group: dict = {}
    for i, g in sorted(rows):
        by_group.setdefault(g, []).append(i)
    expected = {i: (pos + 1, len(ids)) for g, ids in by_group.items() for pos, i in enumerate(ids)}
    assert {r["id"]: (r["pos"], r["size"]) for r in out} == expected


def test_number_rows_over_whole_table_continues_after_start(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k")).repartition(9)
    start = spark.range(1).select(F.lit(100).cast("bigint").alias("m")).agg(F.max("m")).scalar()
    out = number_rows(df, order=["k"], position="pos", start=start).collect()
    assert sorted((r["k"], r["pos"]) for r in out) == [(k, 101 + k) for k in range(2000)]


def plain_split(line: str, backslash: bool = True) -> list:
    """Independent reading of the file dialect as a character state machine."""
    if line.endswith("\r"):
        line = line[:-1]
    out = []
    i, n = 0, len(line)
    while True:
        token = None
        if i < n and line[i] == '"':
            j, text, closed = i + 1, [], False
            while j < n:
                c = line[j]
                if backslash and c == "\\" and j + 1 < n:
                    text.append('"' if line[j + 1] == '"' else line[j:j + 2])
                    j += 2
                elif c == '"' and j + 1 < n and line[j + 1] == '"':
                    text.append('"')
                    j += 2
                elif c == '"':
                    closed = True
                    j += 1
                    break
                else:
                    text.append(c)
                    j += 1
            if closed:
                end = line.find(",", j)
                end = n if end < 0 else end
                token = line[i:end]
                value, i = "".join(text) if end == j else token, end
        if token is None:
            j = line.find(",", i)
            j = n if j < 0 else j
            token, value, i = line[i:j], line[i:j], j
        out.append(None if token in ("\\N", "", '""') else value)
        if i >= n:
            return out
        i += 1


# Lines made up for the test, with the dialect's awkward cases.
ODD_LINES = [
    '1,"a,b",\\N,,""',
    '"say ""hi""",x',
    '"x\\"y",z',
    "NA,N/A,-, 12 ,12.0",
    "a,b\r",
    "",
    ",",
    '"unterminated,quote',
    '"ab"c,d',
    "Élan,Zürich,東京",
    '"",\\N,"\\N"',
    "a,,b,,",
]


@pytest.mark.parametrize("backslash", [True, False])
def test_split_matches_plain_version(spark, backslash):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    got = df.select(split_fields(strip_trailing_cr(F.col("line")), backslash).alias("f")).collect()
    assert [r["f"] for r in got] == [plain_split(line, backslash) for line in ODD_LINES]


def test_split_matches_plain_split_on_delivered_lines(spark, data_root_dir):
    import os

    for folder in ("sf0.01", "odd"):
        for feed in ("airport_feed", "airline_feed", "route_feed"):
            df = spark.read.parquet(os.path.join(data_root_dir, folder, f"{feed}.parquet"))
            rows = df.select(
                "line", split_fields(strip_trailing_cr(F.col("line"))).alias("f")).collect()
            for r in rows:
                assert r["f"] == plain_split(r["line"]), r["line"]


def test_whole_numbers(spark):
    texts = ["12", " 12 ", "12.0", "-7", "+3", "abc", "12abc", "12.5", "3000000000", "-", "1 2",
             None, "", "2147483647", "-2147483648", "2147483648", "0012", "12.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_whole_int(F.col("t"))).collect()]
    assert got == [12, 12, 12, -7, 3, None, None, None, None, None, None,
                   None, None, 2147483647, -2147483648, None, 12, None, None]


def test_decimals_round_half_up(spark):
    df = spark.createDataFrame([("-12.34567891",), ("5.75",), ("-5.75",), ("x",), ("99999",),
                                ("1.23456749999999999999",)],
                               "t string")
    got = df.select(parse_decimal(F.col("t"), 10, 6).alias("lat"),
                    parse_decimal(F.col("t"), 4, 1).alias("tz")).collect()
    assert [str(r["lat"]) for r in got] == ["-12.345679", "5.750000", "-5.750000", "None", "None", "1.234567"]
    assert [str(r["tz"]) for r in got] == ["-12.3", "5.8", "-5.8", "None", "None", "1.2"]


def test_group_counts_sum_to_rows(spark, data_root_dir):
    import os

    from airlint.operators.stats import group_counts

    routes = spark.read.parquet(os.path.join(data_root_dir, "odd", "routes.parquet"))
    total = routes.count()
    for key in ("Source_airport_ID", "Airline_ID"):
        counts = group_counts(routes, key, "n")
        assert counts.agg(F.sum("n")).first()[0] == total
        assert Counter(r[key] for r in routes.select(key).collect()) == {
            r[key]: r["n"] for r in counts.collect()}


def test_schema_types(spark):
    df = spark.createDataFrame([(1, 2)], "g int, c bigint")
    out = sigma_outliers(df, "c")
    assert dict(out.dtypes)["avg_routes"] == "double"
    assert isinstance(out.schema["std_routes"].dataType, T.DoubleType)


def test_outliers_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(0, 1000, 1, 4).selectExpr("if(id < 500, 0, id) AS g").mapInArrow(counted, "g long")
    assert [r.g for r in sigma_outliers(group_counts(rows, "g", "n"), "n").collect()] == [0]
    assert read.value == 1000
    assert with_global_stats(group_counts(rows, "g", "n"), "n").count() == 501
    assert read.value == 2000


def test_growing_summary_equals_the_summary_of_all_routes(spark):
    from airlint.operators.summary import ROUTE_KEYS, GrowingSummary, anomaly_summary

    rnd = random.Random(3)
    schema = ", ".join(f"{k} bigint" for k in ROUTE_KEYS)
    batches = [spark.createDataFrame([tuple(rnd.choice([None, 0, 1, 2, 3, 4, 5]) for _ in ROUTE_KEYS) for _ in range(n)], schema)
               for n in (60, 0, 40, 90)]
    airlines = spark.range(1, 4).withColumnRenamed("id", "Airline_ID")
    growing, routes = GrowingSummary(batches[0]), batches[0]
    for i, batch in enumerate(batches):
        # Parents come in too.
        airports = spark.range(1, 2 + i).withColumnRenamed("id", "Airport_ID")
        if i:
            growing.add(batch)
            routes = routes.unionByName(batch)
        assert growing.summary(airports, airlines).collect() == anomaly_summary(routes, airports, airlines).collect()
    growing.close()
