import csv
import datetime as dt
import io

import pytest
from oracle import assert_same_rows, tables_dir
from pyspark.sql import functions as F

from xrayflow.operators.csv_files import fields, records
from xrayflow.plans import manifest_exports as ME

HEAD = "Image Index,Finding Labels,Patient ID\n"


def write_exports(spark, folder, contents):
    """Made-up export files, one day apart; equal names of days share a time."""
    rows = [(path, dt.datetime(2026, 3, day), text) for path, day, text in contents]
    spark.createDataFrame(rows, "path string, modified_at timestamp, content string").write.parquet(f"{folder}/manifest_exports.parquet")
    return str(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(ME.load_manifest_csv, ME.LOAD_MANIFEST_CSV_SQL), (ME.label_history, ME.LABEL_HISTORY_SQL)])
def test_job_matches_its_statement(spark, scale, job, sql):
    assert assert_same_rows(job(spark, tables_dir(scale)), sql, tables_dir(scale)) > 0


def test_fields_match_the_standard_reader(spark):
    texts = ['a,b\n', 'a,b', '"x,1","say ""hi""",\r\nq,"two\nlines\r\nhere",\\\n', '\n\n,\n', '"",""\n', 'é,"ü\n"\n', '"' + 'long ""text"" ' * 8000 + '",z\n']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.f for r in df.select("i", F.transform(records(F.col("t")), fields).alias("f")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [r or [""] for r in csv.reader(io.StringIO(text, newline=""))], text[:50]


def test_malformed_records_are_quarantined(spark, tmp_path):
    tables = write_exports(spark, tmp_path, [
        ("a.csv", 1, HEAD + "1.png,Mass,7\n2.png,Mass\n,Mass,7\n3.png,Mass,n/a\n\n4.png,,8"),
        ("b.csv", 2, "Patient ID,Note\r\n1.png,2\r\n"), ("c.csv", 3, ""), ("d.csv", 4, HEAD),
        ("e.csv", 5, 'Name,Patient ID,Extra,Finding Labels\r\n1.png,9,"a, ""b""\r\nc"," Edema|Mass "\r\n')])
    rows = {r.image_index: (r.finding_labels, r.patient_id, r.path) for r in ME.load_manifest_csv(spark, tables, str(tmp_path / "out")).collect()}
    assert rows == {"1.png": (" Edema|Mass ", 9, "e.csv"), "4.png": ("", 8, "a.csv")}
    rejects = sorted(((r.path, r.record_no, r.reason, r.record) for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()), key=str)
    assert rejects == [("a.csv", 2, "field_count", "2.png,Mass"), ("a.csv", 3, "no_image_name", ",Mass,7"),
                       ("a.csv", 4, "bad_patient_id", "3.png,Mass,n/a"), ("a.csv", 5, "field_count", ""),
                       ("b.csv", None, "missing_column", None), ("c.csv", None, "missing_column", None)]


def test_history_joins_equal_neighbours(spark, tmp_path):
    day = lambda d: dt.datetime(2026, 3, d)
    line = lambda labels: HEAD + f"1.png,{labels},7\n"
    tables = write_exports(spark, tmp_path, [("b", 1, line("Mass")), ("a", 1, line("lost")), ("c", 2, line("Mass")), ("d", 3, line("mass")),
                                             ("e", 5, line("Mass") + "1.png,Edema,7\n"), ("f", 6, line("Edema"))])
    rows = sorted(tuple(r) for r in ME.label_history(spark, tables, str(tmp_path / "out")).collect())
    assert rows == [("1.png", day(1), day(3), "Mass", "b"), ("1.png", day(3), day(5), "mass", "d"), ("1.png", day(5), None, "Edema", "e")]
