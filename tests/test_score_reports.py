import string

import pytest

from oracle import assert_same_rows
from xrayflow.plans import score_reports as R

CASES = [
    (R.accuracy_report, R.ACCURACY_SQL),
    (R.precision_recall_report, R.PRECISION_RECALL_SQL),
    (R.per_class_accuracy_report, R.PER_CLASS_ACCURACY_SQL),
    (R.softmax_loss_report, R.SOFTMAX_LOSS_SQL),
    (R.confusion_matrix_report, R.CONFUSION_MATRIX_SQL),
    (R.run_epoch_metrics_report, R.RUN_EPOCH_METRICS_SQL),
    (R.best_epoch_report, R.BEST_EPOCH_SQL),
    (R.body_part_report, R.BODY_PART_SQL),
    (R.running_metrics_report, R.RUNNING_METRICS_SQL),
    (R.predict_classes_report, R.PREDICT_CLASSES_SQL),
    (R.top_k_classes_report, R.TOP_K_CLASSES_SQL),
    (R.decode_labels_report, R.DECODE_LABELS_SQL),
    (R.one_hot_labels_report, R.ONE_HOT_LABELS_SQL),
    (R.last_timestep_report, R.LAST_TIMESTEP_SQL),
    (R.sequence_loss_report, R.SEQUENCE_LOSS_SQL),
    (R.epoch_time_report, R.EPOCH_TIME_SQL),
    (R.dedup_scores_table, R.DEDUP_SCORES_SQL),
    (R.confidence_quantiles_report, R.CONFIDENCE_QUANTILES_SQL),
    (R.score_drift_by_day, R.SCORE_DRIFT_BY_DAY_SQL),
    (R.study_accuracy_report, R.STUDY_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0



@pytest.mark.parametrize("positive", [0, 5, 13])
def test_one_versus_rest_precision_recall(spark, sf001, positive):
    sql = string.Template(R.PRECISION_RECALL_ONE_VS_REST_SQL).substitute(positive_label=positive)
    assert assert_same_rows(R.precision_recall_report(spark, sf001, positive_label=positive), sql, sf001) > 0
