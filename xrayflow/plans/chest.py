"""Jobs over the chest label manifest and the 15-finding scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrayflow.functions.columns import sigmoid
from xrayflow.functions.png import PNG_SIGNATURE
from xrayflow.operators import findings as FD
from xrayflow.operators import labels as L
from xrayflow.plans.common import CHEST_IMAGES, output_folder, stage
from xrayflow.tables import read_table


def finding_names(spark: SparkSession, tables: str) -> list[str]:
    return L.names_in_order(L.scheme_entries(read_table(spark, tables, "label_dictionary"), "findings"))


def image_truth(spark: SparkSession, tables: str) -> DataFrame:
    return FD.finding_truth(read_table(spark, tables, "finding_manifest"), finding_names(spark, tables))


# Usable truth per image: one distinct manifest row whose labels are all known names (DuckDB).
TRUTH_SQL = """
SELECT image_index, view_position, patient_id, follow_up,
       list_transform(d.names, lambda n: CASE WHEN list_contains(pieces, n) THEN 1.0 ELSE 0.0 END::FLOAT) AS y
FROM (SELECT image_index, count(*) AS n_versions, any_value(finding_labels) AS fl, any_value(view_position) AS view_position,
             any_value(patient_id) AS patient_id, any_value(follow_up) AS follow_up,
             string_split(any_value(finding_labels), '|') AS pieces
      FROM (SELECT DISTINCT * FROM finding_manifest) GROUP BY image_index) v,
     (SELECT list(label_name ORDER BY label_id) AS names FROM label_dictionary WHERE scheme = 'findings') d
WHERE n_versions = 1 AND fl IS NOT NULL AND fl <> ''
  AND len(list_filter(pieces, lambda p: NOT list_contains(d.names, p))) = 0
"""


def validate_manifest(spark: SparkSession, tables: str, images_root: str = CHEST_IMAGES) -> DataFrame:
    """Per image: rows, distinct versions, whether its file exists and whether its labels are known."""
    v = FD.manifest_versions(read_table(spark, tables, "finding_manifest"))
    paths = (read_table(spark, tables, "image_files").select("path")
             .where(F.col("path").startswith(images_root)))
    labels_ok = FD.labels_ok(F.col("_label_texts"), F.col("_all_filled"), finding_names(spark, tables))
    joined = v.join(paths, F.concat(F.lit(images_root), v["image_index"]) == paths["path"], "left")
    out = joined.select("image_index", F.col("n_rows").cast("bigint").alias("n_rows"), "n_versions",
                        F.col("path").isNotNull().alias("file_exists"), labels_ok.alias("labels_ok"))
    return out.withColumn("ok", (F.col("n_versions") == 1) & F.col("file_exists") & F.col("labels_ok"))


VALIDATE_MANIFEST_SQL = """
WITH d AS (SELECT list(label_name) AS names FROM label_dictionary WHERE scheme = 'findings'),
r AS (SELECT image_index, count(*)::BIGINT AS n_rows,
             bool_and(finding_labels IS NOT NULL AND finding_labels <> ''
                      AND len(list_filter(string_split(finding_labels, '|'), lambda p: NOT list_contains(d.names, p))) = 0)
               AS labels_ok
      FROM finding_manifest, d GROUP BY image_index),
v AS (SELECT image_index, count(*)::BIGINT AS n_versions FROM (SELECT DISTINCT * FROM finding_manifest) GROUP BY 1)
SELECT r.image_index, r.n_rows, v.n_versions, f.path IS NOT NULL AS file_exists,
       coalesce(r.labels_ok, false) AS labels_ok,
       v.n_versions = 1 AND f.path IS NOT NULL AND coalesce(r.labels_ok, false) AS ok
FROM r JOIN v USING (image_index)
LEFT JOIN image_files f ON f.path = 'file:/lake/xr-chest/images/' || r.image_index
"""


def finding_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Share of images with usable truth that carry each finding, by view position."""
    names = finding_names(spark, tables)
    truth = image_truth(spark, tables)
    per_view = truth.groupBy("view_position").agg(F.count(F.lit(1)).alias("n_view"))
    present = truth.select("view_position", F.posexplode("y").alias("i", "v")).where(F.col("v") == 1.0)
    counts = present.groupBy("view_position", "i").agg(F.count(F.lit(1)).alias("n_images"))
    vocab = F.array(*[F.lit(n) for n in names])
    return (counts.join(per_view, counts["view_position"].eqNullSafe(per_view["view_position"]))
            .select(F.element_at(vocab, F.col("i") + 1).alias("finding"), counts["view_position"],
                    "n_images", (F.col("n_images") / F.col("n_view")).alias("prevalence")))


FINDING_PREVALENCE_SQL = f"""
WITH t AS ({TRUTH_SQL}),
nv AS (SELECT view_position, count(*) AS n_view FROM t GROUP BY 1),
d AS (SELECT label_id, label_name FROM label_dictionary WHERE scheme = 'findings'),
c AS (SELECT view_position, i, count(*)::BIGINT AS n_images
      FROM (SELECT view_position, unnest(range(15)) AS i, unnest(y) AS v FROM t) WHERE v = 1 GROUP BY ALL)
SELECT d.label_name AS finding, c.view_position, c.n_images, c.n_images / nv.n_view AS prevalence
FROM c JOIN nv ON c.view_position IS NOT DISTINCT FROM nv.view_position JOIN d ON d.label_id = c.i
"""


def finding_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Images carrying each pair of different findings.

    The pairs of one image come from its own label set, at most 15 names, so each image
    emits a bounded number of pairs whatever the data size.
    """
    names = finding_names(spark, tables)
    k = len(names)
    y = F.col("y")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.transform(
            F.filter(F.sequence(i + 1, F.lit(k)),
                     lambda j: (j < F.lit(k)) & (F.element_at(y, i + 1) == 1.0) & (F.element_at(y, j + 1) == 1.0)),
            lambda j: F.struct(i.alias("a"), j.alias("b")))))
    counts = (image_truth(spark, tables).select(F.explode(pairs).alias("p"))
              .groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n_images")))
    vocab = F.array(*[F.lit(n) for n in names])
    return counts.select(F.element_at(vocab, F.col("a") + 1).alias("finding_a"),
                         F.element_at(vocab, F.col("b") + 1).alias("finding_b"), "n_images")


FINDING_COOCCURRENCE_SQL = f"""
WITH t AS ({TRUTH_SQL}),
e AS (SELECT image_index, unnest(range(15)) AS i, unnest(y) AS v FROM t),
p AS (SELECT a.i AS a, b.i AS b, count(*)::BIGINT AS n_images
      FROM e a JOIN e b ON a.image_index = b.image_index AND a.i < b.i WHERE a.v = 1 AND b.v = 1 GROUP BY ALL),
d AS (SELECT label_id, label_name FROM label_dictionary WHERE scheme = 'findings')
SELECT da.label_name AS finding_a, db.label_name AS finding_b, p.n_images
FROM p JOIN d da ON da.label_id = p.a JOIN d db ON db.label_id = p.b
"""


def manifest_patient_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per patient: images, last follow-up, age range, distinct sexes and impossible ages."""
    rows = read_table(spark, tables, "finding_manifest").distinct().where(F.col("patient_id").isNotNull())
    return (rows.groupBy("patient_id")
            .agg(F.count_distinct("image_index").alias("n_images"),
                 F.max("follow_up").alias("max_follow_up"),
                 F.min("patient_age").alias("min_age"), F.max("patient_age").alias("max_age"),
                 F.count_distinct("patient_sex").alias("n_sexes"),
                 F.coalesce(F.max((F.col("patient_age") < 1) | (F.col("patient_age") > 120)),
                            F.lit(False)).alias("bad_age")))


MANIFEST_PATIENT_SUMMARY_SQL = """
SELECT patient_id, count(DISTINCT image_index)::BIGINT AS n_images, max(follow_up) AS max_follow_up,
       min(patient_age) AS min_age, max(patient_age) AS max_age, count(DISTINCT patient_sex)::BIGINT AS n_sexes,
       coalesce(bool_or(patient_age < 1 OR patient_age > 120), false) AS bad_age
FROM (SELECT DISTINCT * FROM finding_manifest) WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def scores_with_truth(spark, tables) -> DataFrame:
    scores = read_table(spark, tables, "finding_scores").select("score_id", "run_id", "image_index", "logits")
    return scores.join(image_truth(spark, tables).select("image_index", "y"), "image_index")


def multilabel_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled cell accuracy, precision and recall of finding scores against the manifest, per run."""
    return FD.multilabel_metrics(FD.multilabel_counts(scores_with_truth(spark, tables)))


_CELLS_SQL = f"""
WITH t AS ({TRUTH_SQL}),
c AS (SELECT s.run_id, unnest(s.logits)::DOUBLE AS z, unnest(t.y)::DOUBLE AS y
      FROM finding_scores s JOIN t USING (image_index)),
p AS (SELECT *, (CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END) >= 0.5 AS pred FROM c)
"""

MULTILABEL_METRICS_SQL = _CELLS_SQL + """
SELECT run_id, count(*)::BIGINT AS n_cells,
       avg((pred = (y = 1))::INT)::DOUBLE AS accuracy,
       coalesce(count(*) FILTER (WHERE pred AND y = 1) / nullif(count(*) FILTER (WHERE pred), 0), 0)::DOUBLE AS precision,
       coalesce(count(*) FILTER (WHERE pred AND y = 1) / nullif(count(*) FILTER (WHERE y = 1), 0), 0)::DOUBLE AS recall
FROM p GROUP BY run_id
"""


def sigmoid_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Mean sigmoid cross-entropy over every (score, finding) cell, per run."""
    counts = FD.multilabel_counts(scores_with_truth(spark, tables))
    return counts.select("run_id", "n_cells", (F.col("loss_sum") / F.col("n_cells")).alias("loss"))


SIGMOID_LOSS_SQL = _CELLS_SQL + """
SELECT run_id, count(*)::BIGINT AS n_cells, avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss
FROM p GROUP BY run_id
"""


# Distinct logit values per range when the number of value ranges is chosen from the data,
# and the most ranges one (run, finding) is cut into.
AUC_VALUES_PER_RANGE = 1_000_000
AUC_MAX_RANGES = 1024


def finding_auc(spark: SparkSession, tables: str, ranges: int | None = None, output: str | None = None) -> DataFrame:
    """Area under the ROC curve of each finding's logit per run, ties counting one half.

    Scores are first reduced to positive and negative counts per distinct logit value. Each
    (run, finding) is cut into value ranges at approximate quantiles (one sketch aggregate),
    so a run holding most scores still spreads over many tasks; the negatives of all lower
    ranges (a running sum over the small per-range table) plus the running count within the
    range give, for every value, the exact number of negatives below it. The cut points only
    decide where work is split, never the result. ``ranges`` defaults to one per
    ``AUC_VALUES_PER_RANGE`` distinct values of the largest (run, finding).
    """
    names = finding_names(spark, tables)
    cells = FD.finding_cells(scores_with_truth(spark, tables), len(names))
    # The counts per value feed the cut points, the per-range offsets and the ranking, so
    # they are written once (a narrow table) instead of being recomputed for each use.
    per_value = stage(cells.groupBy("run_id", "i", "z").agg(F.count_if("pos").alias("p"),
                                                            F.count_if(~F.col("pos")).alias("q")),
                      f"{output_folder(spark, output, 'finding_auc')}/per_value")
    if ranges is None:
        largest = per_value.groupBy("run_id", "i").count().agg(F.max("count")).first()[0] or 0
        ranges = min(AUC_MAX_RANGES, max(1, -(-largest // AUC_VALUES_PER_RANGE)))
    if ranges > 1:
        cuts = per_value.groupBy("run_id", "i").agg(
            F.percentile_approx("z", [k / ranges for k in range(1, ranges)], 10 * ranges).alias("_cuts"))
        ranged = per_value.join(cuts, ["run_id", "i"]).withColumn(
            "_range", F.size(F.array_distinct(F.filter("_cuts", lambda c: c < F.col("z"))))).drop("_cuts")
        per_range = ranged.groupBy("run_id", "i", "_range").agg(F.sum("q").alias("_q"))
        lower = Window.partitionBy("run_id", "i").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_range.select("run_id", "i", "_range",
                                   F.coalesce(F.sum("_q").over(lower), F.lit(0)).alias("_offset"))
        ranged = ranged.join(offsets, ["run_id", "i", "_range"])
        keys = ["run_id", "i", "_range"]
    else:
        ranged = per_value.withColumn("_offset", F.lit(0))
        keys = ["run_id", "i"]
    below = Window.partitionBy(*keys).orderBy("z").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("neg_below", F.col("_offset") + F.coalesce(F.sum("q").over(below), F.lit(0)))
    per_finding = (ranked.groupBy("run_id", "i")
                   .agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"),
                        F.sum(F.col("p") * (F.col("neg_below") + F.col("q") * 0.5)).alias("wins")))
    runs = read_table(spark, tables, "finding_scores").select("run_id").distinct()
    grid = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))).alias("i"))
    vocab = F.array(*[F.lit(n) for n in names])
    joined = grid.join(per_finding, ["run_id", "i"], "left")
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return joined.select("run_id", F.element_at(vocab, F.col("i") + 1).alias("finding"),
                         n_pos.alias("n_pos"), n_neg.alias("n_neg"),
                         F.when((n_pos > 0) & (n_neg > 0), F.col("wins") / (n_pos.cast("double") * n_neg)).alias("auc"))


FINDING_AUC_SQL = f"""
WITH t AS ({TRUTH_SQL}),
c AS (SELECT s.run_id, unnest(range(15)) AS i, unnest(s.logits) AS z, unnest(t.y) AS y
      FROM finding_scores s JOIN t USING (image_index)),
pairs AS (SELECT a.run_id, a.i, sum(CASE WHEN a.z > b.z THEN 1.0 WHEN a.z = b.z THEN 0.5 ELSE 0 END) AS wins
          FROM c a JOIN c b ON a.run_id = b.run_id AND a.i = b.i AND a.y = 1 AND b.y = 0 GROUP BY ALL),
n AS (SELECT run_id, i, count(*) FILTER (WHERE y = 1)::BIGINT AS n_pos, count(*) FILTER (WHERE y = 0)::BIGINT AS n_neg
      FROM c GROUP BY ALL),
grid AS (SELECT run_id, unnest(range(15)) AS i FROM (SELECT DISTINCT run_id FROM finding_scores)),
d AS (SELECT label_id, label_name FROM label_dictionary WHERE scheme = 'findings')
SELECT g.run_id, d.label_name AS finding, coalesce(n.n_pos, 0) AS n_pos, coalesce(n.n_neg, 0) AS n_neg,
       CASE WHEN n.n_pos > 0 AND n.n_neg > 0 THEN coalesce(p.wins, 0) / (n.n_pos * n.n_neg) END AS auc
FROM grid g JOIN d ON d.label_id = g.i LEFT JOIN n USING (run_id, i) LEFT JOIN pairs p USING (run_id, i)
"""


def predict_multilabel(spark: SparkSession, tables: str) -> DataFrame:
    """Independent sigmoid probabilities of each score's 15 logits and the findings predicted present."""
    names = finding_names(spark, tables)
    vocab = F.array(*[F.lit(n) for n in names])
    probs = F.transform(F.col("logits"), lambda z: sigmoid(z.cast("double")))
    scored = read_table(spark, tables, "finding_scores").select("score_id", "run_id", "image_index",
                                                                probs.alias("probs"))
    present = F.filter(F.transform(F.col("probs"), lambda p, i: F.when(p >= 0.5, F.element_at(vocab, i + 1))),
                       lambda n: n.isNotNull())
    return scored.select("score_id", "run_id", "image_index", "probs", present.alias("findings"))


PREDICT_MULTILABEL_SQL = """
WITH d AS (SELECT list(label_name ORDER BY label_id) AS names FROM label_dictionary WHERE scheme = 'findings'),
p AS (SELECT score_id, run_id, image_index,
             list_transform(logits, lambda z: CASE WHEN z >= 0 THEN 1 / (1 + exp(-z::DOUBLE))
                                                   ELSE exp(z::DOUBLE) / (1 + exp(z::DOUBLE)) END) AS probs
      FROM finding_scores)
SELECT score_id, run_id, image_index, probs,
       list_filter(list_transform(range(len(probs)), lambda i: CASE WHEN probs[i + 1] >= 0.5 THEN d.names[i + 1] END),
                   lambda n: n IS NOT NULL) AS findings
FROM p, d
"""


def manifest_image_size_check(spark: SparkSession, tables: str, images_root: str = CHEST_IMAGES) -> DataFrame:
    """Per distinct manifest ``(image, recorded width, recorded height)`` with a stored file:
    the stored image's size, read from its PNG header, and whether the two sizes agree in
    aspect.

    A stored copy resized from ``ow x oh`` to ``sw x sh`` (each side rounded to whole pixels)
    satisfies ``|sw * oh - sh * ow| <= (ow + oh) / 2``, so that is the test; no fixed
    tolerance is involved. The size comes from header bytes 17 to 24 in the JVM, so no image
    is decoded. ``aspect_agrees`` is null when either size is unknown (no PNG header, a
    recorded side missing or not positive).
    """
    manifest = (read_table(spark, tables, "finding_manifest")
                .select("image_index", "orig_width", "orig_height").distinct())
    header = F.substring(F.col("content"), 1, 24)
    is_png = ((F.substring(header, 1, 8) == F.lit(PNG_SIGNATURE)) & (F.substring(header, 13, 4) == F.lit(b"IHDR"))
              & (F.length(header) == 24))

    def be32(offset: int):
        return F.when(is_png, F.conv(F.hex(F.substring(header, offset, 4)), 16, 10).cast("bigint"))

    stored = (read_table(spark, tables, "image_files").where(F.col("path").startswith(images_root))
              .select("path", be32(17).alias("stored_width"), be32(21).alias("stored_height")))
    joined = manifest.join(stored, F.concat(F.lit(images_root), manifest["image_index"]) == stored["path"])
    ow, oh, sw, sh = (F.col(c) for c in ("orig_width", "orig_height", "stored_width", "stored_height"))
    known = (ow > 0) & (oh > 0) & sw.isNotNull()
    agrees = F.when(known, F.abs(sw * oh - sh * ow) * 2 <= ow + oh)
    return joined.select("image_index", "orig_width", "orig_height", "stored_width", "stored_height",
                         agrees.alias("aspect_agrees"))


MANIFEST_IMAGE_SIZE_CHECK_SQL = """
WITH m AS (SELECT DISTINCT image_index, orig_width, orig_height FROM finding_manifest),
s AS (SELECT path,
             CASE WHEN content[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB AND content[13:16] = 'IHDR'::BLOB
                       AND octet_length(content) >= 24 THEN content[17:24] END AS dims
      FROM image_files WHERE starts_with(path, 'file:/lake/xr-chest/images/')),
j AS (SELECT m.*,
             CASE WHEN dims IS NOT NULL THEN ('0x' || hex(dims[1:4]))::BIGINT END AS stored_width,
             CASE WHEN dims IS NOT NULL THEN ('0x' || hex(dims[5:8]))::BIGINT END AS stored_height
      FROM m JOIN s ON s.path = 'file:/lake/xr-chest/images/' || m.image_index)
SELECT image_index, orig_width, orig_height, stored_width, stored_height,
       CASE WHEN orig_width > 0 AND orig_height > 0 AND stored_width IS NOT NULL
            THEN abs(stored_width * orig_height - stored_height * orig_width) * 2 <= orig_width + orig_height
       END AS aspect_agrees
FROM j
"""
