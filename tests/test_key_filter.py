from pyspark.sql import functions as F

from starloom.operators.key_filter import may_match


def test_keeps_all_matches_and_few_others(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") > 0, F.concat(F.lit("k"), F.col("id") % 20_000)).alias("k"), "id")
    keys = spark.range(2_000).select(F.when(F.col("id") > 0, F.concat(F.lit("k"), F.col("id") * 3)).alias("sought"))
    kept = may_match(rows, "k", keys, "sought")
    exact = rows.join(keys, F.col("k") == F.col("sought"), "left_semi")
    assert exact.exceptAll(kept).isEmpty()
    assert exact.count() <= kept.count() < exact.count() + 400
    assert kept.where("k is null").isEmpty()
    assert kept.groupBy("k").count().where("count < 2").isEmpty()
