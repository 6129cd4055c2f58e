import math

from pyspark.sql import functions as F

from starloom.plans.measures import as_double, money_sum


def _total(spark, *values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    return rows.agg(as_double(money_sum("v")).alias("s")).first()["s"]


def test_values_that_are_no_numbers_show_in_the_total(spark):
    assert math.isnan(_total(spark, 1.0, float("nan"), 2.0))
    assert math.isnan(_total(spark, 1.0, float("inf")))
    assert math.isnan(_total(spark, -1.0, float("-inf")))


def test_nulls_are_passed_over(spark):
    assert _total(spark, 1.1, None, 2.2) == 3.3
    assert _total(spark, None) is None


def test_bad_value_shows_after_a_second_sum(spark):
    rows = spark.createDataFrame([(1, 1.0), (1, float("nan")), (2, 5.0)], "k int, v double")
    per_key = rows.groupBy("k").agg(money_sum("v").alias("s"))
    assert math.isnan(per_key.agg(as_double(F.sum("s")).alias("s")).first()["s"])
