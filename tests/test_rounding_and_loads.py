"""Rounding, whole-number parsing, quoted line breaks and failing statements, on rows made up here."""

from compare import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.numeric import growth_percent, percent, ratio
from mercato.jobs import reports
from mercato.session import scratch_path
from mercato.sources.csv import read_text_csv, read_typed_csv, typed_column
from mercato.sources.parquet import read_table
from mercato.sql import batch_summary, sql_batch


def test_quotients_are_rounded_once(spark):
    row = spark.range(1).select(
        percent(F.lit(6668), F.lit(20003)).cast("string"), ratio(F.lit(1), F.lit(8)).cast("string"), ratio(F.lit(-1), F.lit(8)).cast("string"),
        percent(F.lit(1), F.lit(0)), growth_percent(F.lit(97), F.lit(100)).cast("string"), percent(F.lit(None).cast("long"), F.lit(3)),
    ).first()
    assert tuple(row) == ("33.33", "0.13", "-0.13", None, "-3.00", None)


def test_fractions_are_no_whole_numbers(spark):
    texts = spark.createDataFrame([("225",), ("225.0",), ("225.7",), ("-3",), (" ",), ("x",)], "v string")
    assert [r[0] for r in texts.select(typed_column("v", T.IntegerType(), True)).collect()] == [225, 225, None, -3, None, None]


def test_quoted_line_breaks_stay_in_their_field(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"x\ny"\n2,z\n', encoding="utf-8")
    assert sorted(map(tuple, read_text_csv(spark, str(tmp_path / "t.csv")).collect())) == [("1", "x\ny"), ("2", "z")]


def test_a_statement_that_fails_on_data_does_not_stop_the_batch(spark):
    spark.createDataFrame([("",), ("2",)], "v string").createOrReplaceTempView("prices")
    done = batch_summary(spark, sql_batch(spark, ["SELECT CAST(v AS INT) + 1 AS x FROM prices WHERE CAST(v AS INT) > 0", "SELECT 1 AS one"])).orderBy("position").collect()
    assert [r.status for r in done] == ["failed", "ok"] and done[1].row_count == 1


def test_typed_load_drops_ragged_rows_of_a_file_with_further_columns(spark):
    path = scratch_path(spark, "ragged")
    lines = ["id,name,other", "1,a,x", "2,b", "3,c,x,y", "4,d,x"]  # deliberately ragged
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    schema = spark.createDataFrame([], "id int, name string").schema
    assert sorted(map(tuple, read_typed_csv(spark, path, schema).collect())) == [(1, "a"), (4, "d")]


def test_category_listing_shows_translations_of_the_table(spark):
    folder = data_dir("sf0.01")
    found = reports.category_listing(spark, folder).collect()
    assert len(set(found)) == 5 and set(found) <= set(read_table(spark, folder, "category_names").collect())
