"""Ranks by ranges equal row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopbeam.operators.ranks import with_rank


def test_equals_row_number(spark):
    # Made-up rows: one group holds most of them, one has no name.
    group = F.when(F.col("id") % 7 > 1, "big").when(F.col("id") % 7 == 1, F.col("id").cast("string"))
    rows = spark.range(0, 5000, 1, 8).select(group.alias("g"), (F.col("id") * 37 % 101).alias("v"), "id")
    order = [F.col("v").desc(), F.col("id")]
    got = with_rank(rows, order, ["g"])
    want = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long")).withColumn(
        "total", F.count("*").over(Window.partitionBy("g"))
    )
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    whole = {r.id: (r.rank, r.total) for r in with_rank(rows, order).collect()}
    ordered = [r.id for r in rows.orderBy(*order).collect()]
    assert whole == {i: (n, 5000) for n, i in enumerate(ordered, 1)}
    assert with_rank(rows.where("false"), order, ["g"]).count() == 0
