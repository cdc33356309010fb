"""Export files with changing columns, loaded once each."""

import pytest
from pyspark.sql import types as T

from mercato.sources.exports import ExportTable

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampNTZType())])
ADDED = T.StructType([T.StructField("channel", T.StringType())])


def test_files_load_once_by_column_name(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in"
    folder.mkdir()
    # Exports made up for the test, with a short record and an empty file.
    (folder / "a.csv").write_text('id,n\n" x ",1\n"",2\nshort\n')
    (folder / "b.csv").write_text('channel,at,n,id,more\nweb,2020-01-02 03:04:05.000006,3,"say ""hi""\nthere",z\n')
    (folder / "empty.csv").write_text("")
    (folder / "header.csv").write_text("id,n\n")
    table = ExportTable(spark, str(tmp_path / "table"), SCHEMA, ADDED)

    def rows():
        return {(r.id, r.n, r["at"] and str(r["at"]), r.channel, r.source_file) for r in table.rows().collect()}

    with monkeypatch.context() as m:  # stops after the rows are stored, before the ledger is
        m.setattr(ExportTable, "rows", lambda _: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.load(str(folder))
    assert table.load(str(folder)) == ["a.csv", "b.csv", "header.csv"]
    want = {(" x ", 1, None, None, "a.csv"), (None, 2, None, None, "a.csv"), ('say "hi"\nthere', 3, "2020-01-02 03:04:05.000006", "web", "b.csv")}
    assert rows() == want and table.rows().count() == 3
    assert {r.source_file: (r.records, r.missing_columns, r.further_columns) for r in table.ledger().collect()} == {
        "a.csv": (2, ["at"], []), "b.csv": (1, [], ["channel", "more"]), "header.csv": (0, ["at"], [])}

    assert table.load(str(folder)) == [] and table.rows().count() == 3
    (folder / "c.csv").write_text("n,id\n4,y\n")
    assert table.load(str(folder)) == ["c.csv"] and rows() == want | {("y", 4, None, None, "c.csv")}
