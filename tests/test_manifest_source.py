from pyspark.sql import functions as F

from xrayflow.sources.manifest import read_manifest_csv, store_manifest_csv
from xrayflow.tables import read_table


def test_csv_manifest_round_trips(spark, odd, tmp_path):
    manifest = read_table(spark, odd, "finding_manifest")
    folder = str(tmp_path / "csv")
    manifest.write.option("header", True).csv(folder)
    # An empty CSV field reads as null: the format does not tell an empty text from a missing one.
    manifest = manifest.withColumn("finding_labels", F.nullif("finding_labels", F.lit("")))
    back = read_manifest_csv(spark, folder)
    assert back.columns == manifest.columns
    assert back.count() == manifest.count()
    assert back.exceptAll(manifest).count() == 0 and manifest.exceptAll(back).count() == 0


def test_unparsable_fields_become_null(spark, tmp_path):
    # Made-up manifest lines: one well formed, one with text where numbers belong.
    path = tmp_path / "manifest.csv"
    path.write_text("Image Index,Finding Labels,Follow-up #,Patient ID,Patient Age,Patient Gender,View Position,"
                    "Width,Height,Spacing\n"
                    "00000001_000.png,Cardiomegaly|Effusion,0,1,58,M,PA,2682,2749,0.143\n"
                    "00000002_000.png,No Finding,zero,2,81Y,F,AP,2500,2048,x\n")
    rows = {r.image_index: r for r in read_manifest_csv(spark, str(path)).collect()}
    assert rows["00000001_000.png"].finding_labels == "Cardiomegaly|Effusion"
    assert rows["00000001_000.png"].pixel_spacing == 0.143
    bad = rows["00000002_000.png"]
    assert bad.follow_up is None and bad.patient_age is None and bad.pixel_spacing is None
    assert bad.view_position == "AP"
    tables = str(tmp_path / "tables")
    store_manifest_csv(spark, str(path), tables)
    assert read_table(spark, tables, "finding_manifest").count() == 2
