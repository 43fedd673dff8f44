"""Spread row numbers equal a per-group window, also when one group dominates."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfprice.functions.ranking import row_number_spread


def test_spread_row_number_equals_window(spark):
    # Keep the range partitions apart (small input would be coalesced into one).
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        _check(spark)
    finally:
        spark.conf.set(key, before)


def _check(spark):
    # One hot group holding most rows, small groups, repeated scores and null scores.
    rows = [(1, i % 7 if i % 11 else None, float(i % 13), i) for i in range(6000)]
    rows += [(g, 1, 1.0, 10_000 + g) for g in range(2, 40)]
    rows += [(40, None, None, 20_000), (40, None, 2.0, 20_001), (40, 3, None, 20_002)]
    df = spark.createDataFrame(rows, "g int, n int, s double, id int")
    order = [F.desc("n"), F.desc("s"), F.asc("id")]
    got = row_number_spread(df, ["g"], order, "r")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w))
    cols = ["g", "id", "r"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    # The hot group really was split over several range partitions.
    ranged = df.repartitionByRange(F.col("g").asc(), *order)
    spans = ranged.filter("g = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spans > 1
