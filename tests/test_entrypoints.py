"""The warehouse report script end to end."""

from compare import data_dir, duck, rows_of_spark, rows_of_sql, same_rows

from mercato.jobs import entrypoints


def test_report_script_run_counts(spark, tmp_path):
    folder = data_dir("odd")
    got = rows_of_spark(entrypoints.report_script_run(spark, folder, str(tmp_path / "script")))
    want = rows_of_sql(duck(folder), entrypoints.REPORT_SCRIPT_RUN_SQL)
    assert same_rows(got, want) is None, same_rows(got, want)
    assert len(got) == 10
