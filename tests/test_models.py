import math

import pytest
from oracle import tables_dir

from xrayflow.plans import finding_reports
from xrayflow.plans import forecast as FC
from xrayflow.plans import models as MD
from xrayflow.plans import text_model as TM


def _loss(p):
    return -math.log(max(p, 1e-300))


def test_classifier_beats_class_frequencies(spark, sf001, tmp_path):
    rows = MD.fit_classifier(spark, sf001, output=str(tmp_path / "c")).collect()
    assert rows
    train = [r for r in rows if r.split == "train"]
    freq = {}
    for r in train:
        freq[r.label] = freq.get(r.label, 0) + 1
    baseline = sum(_loss(freq[r.label] / len(train)) for r in train) / len(train)
    fitted = sum(_loss(r.probs[r.label]) for r in train) / len(train)
    assert fitted <= baseline + 0.01
    for r in rows:
        assert len(r.probs) == 14 and abs(sum(r.probs) - 1) < 1e-6
        assert r.pred == max(range(14), key=lambda i: (r.probs[i], -i))
    metrics = spark.read.parquet(str(tmp_path / "c" / "metrics")).collect()
    assert {m.split for m in metrics} <= {"train", "eval"}


def test_multilabel_beats_label_frequencies(spark, sf001, tmp_path):
    rows = MD.fit_multilabel(spark, sf001, output=str(tmp_path / "m")).collect()
    train = [r for r in rows if r.split == "train"]
    assert train
    for i in range(15):
        y = [r.labels[i] for r in train]
        f = sum(y) / len(y)

        def bce(p, t):
            p = min(max(p, 1e-15), 1 - 1e-15)
            return -(t * math.log(p) + (1 - t) * math.log(1 - p))
        baseline = sum(bce(f, t) for t in y) / len(y)
        fitted = sum(bce(r.probs[i], r.labels[i]) for r in train) / len(train)
        assert fitted <= baseline + 0.01, i
    for r in rows:
        assert len(r.probs) == 15 and all(0 <= p <= 1 for p in r.probs)
        assert r.pred == [1.0 if p >= 0.5 else 0.0 for p in r.probs]


def test_chest_features_hold_the_accepted_images(spark, odd, tmp_path):
    from xrayflow.plans.chest_dataset import build_manifest_dataset
    rows = MD.chest_features(spark, odd, str(tmp_path / "f")).collect()
    built = build_manifest_dataset(spark, odd, output=str(tmp_path / "b")).collect()
    assert sorted((r.image_index, tuple(r.labels), *r.x[2:]) for r in rows) == sorted((r.image_index, tuple(r.labels), r.height, r.width) for r in built)
    assert all(0 <= r.x[0] <= 1 for r in rows) and rows


def frequency_loss(y):
    f = min(max(sum(y) / len(y), 1e-15), 1 - 1e-15)
    return sum(-math.log(f if t else 1 - f) for t in y) / len(y)


def mean_loss(probs, y):
    return sum(-math.log(max(p if t else 1 - p, 1e-15)) for p, t in zip(probs, y)) / len(y)


@pytest.mark.parametrize("labels", ["0", "1"])
def test_equal_train_labels_are_predicted_everywhere(spark, tmp_path, labels):
    """Made-up report lines with one label only, one of them without tokens."""
    content = "sentence\tlabel\n" + "".join(f"word{i} here\t{labels}\n" for i in range(40)) + f"\t{labels}\n"
    spark.createDataFrame([("a.txt", content)], "path string, content string").write.parquet(str(tmp_path / "report_files.parquet"))
    rows = TM.fit_sentence_classifier(spark, str(tmp_path)).collect()
    assert len(rows) == 41 and {r.pred for r in rows} == {int(labels)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_uses_earlier_images_only(spark, scale, tmp_path):
    rows = FC.forecast_findings(spark, tables_dir(scale), output=str(tmp_path / "f")).collect()
    sequences = {}
    for r in finding_reports.image_sequences(spark, tables_dir(scale)).collect():
        sequences.setdefault(r.patient_id, []).append((r.follow_up, r.image_index, tuple(r.y)))
    want, history = {}, {}
    for patient, images in sequences.items():
        images.sort()
        for step, (_, image, y) in enumerate(images):
            if step:
                want[image] = (patient, step, y)
                history[image] = tuple(i[2] for i in images[:step])
    assert {r.image_index: (r.patient_id, r.step, tuple(r.labels)) for r in rows} == want and rows
    alike = {}
    for r in rows:
        assert len(r.probs) == 15 and all(0 <= p <= 1 for p in r.probs)
        assert alike.setdefault(history[r.image_index], r.probs) == r.probs
    assert len({(r.patient_id, r.split) for r in rows}) == len({r.patient_id for r in rows})
    train = [r for r in rows if r.split == "train"]
    for i in range(15):
        y = [r.labels[i] for r in train]
        assert mean_loss([r.probs[i] for r in train], y) <= frequency_loss(y) + 0.01, i
