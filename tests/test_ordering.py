"""Split-range row numbers and previous values equal a plain window, also when groups are split."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from driftkit.operators.ordering import _with_ranges, previous_values, row_numbers


def _data(spark):
    rows = [("hot", i * 7 % 1000 + (i % 3) * 1000, f"v{i % 4}" if i % 5 else None) for i in range(300)]
    rows += [("cold", 5, "a"), ("cold", 5, "b"), ("single", -3, None)]
    return spark.createDataFrame(rows, "g string, o long, v string")


def test_row_numbers_match_window(spark):
    df = _data(spark)
    w = Window.partitionBy("g").orderBy("o", "v")
    want = sorted(df.withColumn("rn", F.row_number().over(w).cast("bigint")).collect())
    for per_range in (1_000_000, 7, 1):
        got = sorted(row_numbers(df, ["g"], "o", tiebreak=["v"], rows_per_range=per_range).collect())
        assert got == want


def test_previous_values_match_window(spark):
    df = _data(spark).dropDuplicates()
    w = Window.partitionBy("g").orderBy("o", "v")
    want = sorted(
        df.select("*", F.lag("v").over(w).alias("previous"), (F.row_number().over(w) > 1).alias("has_previous"))
        .collect()
    )
    for per_range in (1_000_000, 10, 1):
        got = sorted(previous_values(df, ["g"], "o", "v", tiebreak=["v"], rows_per_range=per_range).collect())
        assert got == want


def test_one_distant_value_leaves_no_overfull_range(spark):
    df = spark.range(3000).union(spark.createDataFrame([(10**12,)], "id long")).select(F.lit("hot").alias("g"), F.col("id").alias("o"))
    ranges = _with_ranges(df, ["g"], "o", 100).groupBy("_range").count()
    assert ranges.agg(F.max("count")).first()[0] <= 200
    numbers = row_numbers(df, ["g"], "o", rows_per_range=100)
    assert numbers.where("rn <> least(o, 3000) + 1").isEmpty() and numbers.count() == 3001
