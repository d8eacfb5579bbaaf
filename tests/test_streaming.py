import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_same_rows
from xrayflow.streaming import ingest, upsert


def test_ingest_reads_folder_tables_and_new_files(spark, odd, tmp_path):
    files, out = spark.read.parquet(f"{odd}/image_files.parquet"), str(tmp_path / "ingest")
    spark.read.parquet(f"{odd}/label_dictionary.parquet").write.parquet(str(tmp_path / "label_dictionary.parquet"))
    for half in (0, 1):
        files.where(F.crc32("path") % 2 == half).write.mode("append").parquet(str(tmp_path / "image_files.parquet"))
        got = ingest.ingest_table(spark, str(tmp_path), output=out)
    whole = ingest.ingest_table(spark, odd, output=str(tmp_path / "whole"))
    assert sorted(r.path for r in got.collect()) == sorted(r.path for r in whole.collect())


def test_merge_is_order_and_replay_independent(spark, odd, tmp_path):
    # Batches cut from the score log for the test: halves by score id, applied in reverse, one replayed.
    scores = spark.read.parquet(f"{odd}/class_logits.parquet")
    low, high = scores.where(F.col("score_id") < 2500), scores.where(F.col("score_id") >= 2500)
    folder = str(tmp_path / "table")
    for batch in (high, low, high, scores.limit(50)):
        upsert.merge_batch(spark, folder, batch)
    table = upsert.read_current(spark, folder, scores.schema)
    sql = "SELECT * FROM class_logits QUALIFY row_number() OVER (PARTITION BY score_id) = 1"
    assert assert_same_rows(table, sql, odd) == scores.select("score_id").distinct().count()
