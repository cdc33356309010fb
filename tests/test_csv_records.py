"""CSV files with line breaks inside fields, cut into blocks of many sizes."""

import random

import pytest

from mercato.session import scratch_path
from mercato.sources.csv import read_text_csv
from mercato.sources.csv_records import read_csv_records


@pytest.mark.parametrize("end,block", [("\n", 400), ("\r\n", 900), ("\n", 1 << 20)])
def test_records_are_whole_wherever_blocks_end(spark, end, block):
    rng = random.Random(block)
    cells = ["", "a", ' "q" ', "x\ny", "\n\n", "r\r\nn", ",", '"', "long " * 30, "é\n"]
    rows = [[str(i), rng.choice(cells), rng.choice(cells)] for i in range(300)]

    def line(row):
        return ",".join(f'"{c.replace(chr(34), 2 * chr(34))}"' if set(c) & set('",\n\r') else c for c in row)

    lines = ["the-id,first,second", *map(line, rows), "900,short", "901,a,b,c", ""]  # deliberately ragged ones at the end
    path = scratch_path(spark, "test-csv")
    spark.createDataFrame([(end.join(lines),)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        schema = spark.createDataFrame([], "the_id int, second string, first string, missing string").schema
        found = sorted(map(tuple, read_csv_records(spark, path, schema).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(int(i), b or None, a or None, None) for i, a, b in rows]


@pytest.mark.parametrize("odd,tasks", [("", 2), ('x,5" pipe,y\n', 1)])
def test_one_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, tmp_path, odd, tasks):
    # Rows made up for the test: breaks, quotes and commas in fields, short records, and a quote in an unquoted field.
    rows = "".join(f'{i},"two\nlines, ""{i}""",\n{i},short\n{i},"","""\r\n"\n\n' for i in range(400))
    path = tmp_path / "cities.csv"
    path.write_bytes(f'\ufeffthe id,"a-b",c\n{odd}{rows}{odd}'.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found, whole = read_text_csv(spark, str(path)), read_text_csv(spark, str(path), multiline=True)
        assert found.columns == whole.columns == ["the_id", "a_b", "c"]
        assert min(found.rdd.getNumPartitions(), 2) == tasks
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
        assert found.count() == 800 + 2 * bool(odd)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
