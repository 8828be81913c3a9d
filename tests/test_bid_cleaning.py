import datetime as dt

from fieldwork.functions.columns import parse_day_month_year
from fieldwork.operators.pricing import clean_bid_rows
from fieldwork.session import store_table


def test_bids_are_sorted_once_to_find_copies(spark):
    rows = [(i % 50, "q", "10", f"{i % 50:09d}", 2.5, "05-Mar-99", 7.0) for i in range(60)]
    bids = spark.createDataFrame(rows, "bid_id long, quote_type string, fsc string, niin string, unit_price double, bid_date string, quantity double")
    clean = clean_bid_rows(bids)
    assert sorted((r.bid_id, r.bid_date, r.bid_year) for r in clean.collect()) == [(i, dt.date(1999, 3, 5), 1999) for i in range(50)]
    plan = clean_bid_rows(bids)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_bid_dates(spark):
    dates = {"1-Jan-20": dt.date(2020, 1, 1), " 05-dec-68 ": dt.date(2068, 12, 5), "9-SEP-69": dt.date(1969, 9, 9), "29-Feb-00": dt.date(2000, 2, 29),
             "29-Feb-01": None, "00-Jan-20": None, "32-Jan-20": None, "1-Foo-20": None, "1-Jan-2020": None, "1-2-Jan-20": None, "": None, None: None}
    table = spark.createDataFrame([(text,) for text in dates], "text string")
    assert {r.text: r.day for r in table.withColumn("day", parse_day_month_year("text")).collect()} == dates


def test_stored_tables_are_read_by_column(spark):
    table = spark.range(10).selectExpr("id", "id * 2 AS twice", "'x' AS text")
    stored = store_table(spark, table)
    assert sorted(stored.collect()) == sorted(table.collect())
    assert "ReadSchema: struct<twice:bigint>" in stored.select("twice")._jdf.queryExecution().executedPlan().toString().replace("\n", "")
