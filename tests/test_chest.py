import pytest

from oracle import assert_same_rows
from xrayflow.plans import chest as C

CASES = [
    (C.manifest_image_size_check, C.MANIFEST_IMAGE_SIZE_CHECK_SQL),
    (C.validate_manifest, C.VALIDATE_MANIFEST_SQL),
    (C.finding_prevalence, C.FINDING_PREVALENCE_SQL),
    (C.finding_cooccurrence, C.FINDING_COOCCURRENCE_SQL),
    (C.manifest_patient_summary, C.MANIFEST_PATIENT_SUMMARY_SQL),
    (C.multilabel_metrics, C.MULTILABEL_METRICS_SQL),
    (C.sigmoid_loss, C.SIGMOID_LOSS_SQL),
    (C.finding_auc, C.FINDING_AUC_SQL),
    (C.predict_multilabel, C.PREDICT_MULTILABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_auc_does_not_depend_on_value_ranges(spark, sf001, ranges):
    assert assert_same_rows(C.finding_auc(spark, sf001, ranges=ranges), C.FINDING_AUC_SQL, sf001) > 0
