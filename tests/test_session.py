"""Session helpers: shared folders and filters kept above projections."""

from pyspark.sql import functions as F

from wheelstats.session import keep_rows, new_run_dir, shared_root


def test_shared_root_is_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_keep_rows_filters_and_keeps_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "n int, s string")
    got = keep_rows(df.withColumn("u", F.upper("s")), F.col("u").isNotNull())
    assert got.columns == ["n", "s", "u"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", "A"), (3, "c", "C")]
    assert keep_rows(df, F.lit(False)).count() == 0
