from pyspark.sql import functions as F

from fieldwork.llm.rows import with_row_key, without_keys


def test_row_keys_are_unique_and_stay(spark, tmp_path):
    spark.range(1000).selectExpr("id % 7 AS doc_id", "id").repartition(5).write.parquet(f"{tmp_path}/t")
    for table in (spark.read.parquet(f"{tmp_path}/t"), spark.range(1000).selectExpr("id % 7 AS doc_id", "id")):
        keyed = with_row_key(spark, table)
        first = {r.id: r.row_key for r in keyed.collect()}
        assert len(set(first.values())) == 1000
        assert {r.id: r.row_key for r in keyed.filter("id % 3 = 0").repartition(2).collect()}.items() <= first.items()


def test_rows_without_the_keys(spark):
    table = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    for wanted in ("id % 5 = 0", "id < 0", "id >= 0"):
        left = without_keys(spark, table, table.filter(wanted).select("id"), "id")
        assert left.count() == table.filter(f"NOT coalesce({wanted}, false)").count() and left.columns == ["id", "text"]


def test_row_keys_are_made_without_rows_from_python(spark, tmp_path, monkeypatch):
    spark.range(100).repartition(3).write.parquet(f"{tmp_path}/t")
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert with_row_key(spark, spark.read.parquet(f"{tmp_path}/t")).select("row_key").distinct().count() == 100
