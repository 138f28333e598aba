"""Fields, messages and results that earlier limits would have broken."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.functions.parse import split_tokens
from airlint.operators.graph import connected_components
from airlint.plans.jobs import _message
from airlint.sources.results import read_result


def test_a_quoted_field_may_have_a_million_characters(spark):
    for escapes in (True, False):
        df = spark.range(1).select(F.concat(F.lit('1,"'), F.repeat(F.lit('a,""'), 250_000), F.lit('",x')).alias("line"))
        tokens = df.select(split_tokens(F.col("line"), escapes).alias("t")).select(F.size("t"), F.length(F.col("t")[1])).first()
        assert tuple(tokens) == (3, 1_000_002)


def test_error_messages_stay_whole():
    text = "first line\n" + "x" * 5000
    assert _message(ValueError(text)) == text


def test_results_are_read_by_their_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,x\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()), T.StructField("c", T.LongType())])
    assert [tuple(r) for r in read_result(spark, str(tmp_path), schema).collect()] == [("x", 1, None)]


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(1001).select(F.col("id").alias("node"))
    edges = spark.range(999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(nodes, edges).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 1000), (1000, 1)]
