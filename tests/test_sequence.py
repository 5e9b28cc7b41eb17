from pyspark.sql import functions as F

from ledgerline.operators.sequence import number_rows, with_sequence
from ledgerline.session import checkpoint_root


def test_ordered_sequence_is_dense_and_follows_the_order(spark):
    df = spark.range(0, 50_000).select((F.col("id") * 7919 % 50_021).alias("k")).repartition(13)
    got = with_sequence(df, ["k"], "s", start=100).orderBy("k").collect()
    assert [r["s"] for r in got] == list(range(101, 50_101))


def test_ordered_sequence_with_nulls_first(spark):
    rows = [(None, "b"), ("2024-01-02", "a"), (None, "a"), ("2023-05-01", "c")]
    df = spark.createDataFrame(rows, "t string, name string")
    got = with_sequence(df, [F.col("t").asc_nulls_first(), F.col("name")], "s").orderBy("s").collect()
    assert [(r["t"], r["name"]) for r in got] == [(None, "a"), (None, "b"), ("2023-05-01", "c"), ("2024-01-02", "a")]


def test_in_place_numbering_is_dense(spark):
    checkpoint_root(spark)
    df = spark.range(0, 30_000).repartition(7).checkpoint(eager=True)
    numbered = number_rows(df, "n", start=5)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(6, 30_006))
    assert numbered.select("id", "n").subtract(numbered.select("id", "n")).count() == 0


def test_empty_input_numbers_nothing(spark):
    empty = spark.createDataFrame([], "k long")
    assert with_sequence(empty, ["k"], "s").count() == 0


def test_wide_rows_keep_their_numbers(spark):
    # Rows with a long text column shuffle into other partitions than their keys alone would.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.range(0, 20_000).select("id", F.repeat(F.md5(F.col("id").cast("string")), 8).alias("text"))
        got = with_sequence(df, ["id"], "s").select("id", "s").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got)) == [(i, i + 1) for i in range(20_000)]
