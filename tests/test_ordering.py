from pyspark.sql import functions as F

from hoardline.functions.ordering import global_position


def test_positions_cover_every_row_when_the_data_is_split(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = spark.range(3_000_000).select((F.xxhash64("id") % 1000).alias("k"), "id",
                                             F.repeat(F.lit("x"), 40).alias("wide"))
        placed = global_position(rows, [F.col("k").asc(), F.col("id").asc()])
        total = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(total) == (3_000_000, 3_000_000, 1, 3_000_000)
        first = [r["id"] for r in placed.orderBy("position").limit(5).collect()]
        assert first == [r["id"] for r in rows.orderBy("k", "id").limit(5).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_positions_of_an_empty_table(spark):
    assert global_position(spark.range(0), [F.col("id").asc()]).count() == 0
