"""The label model beats the majority label on held-out rows."""

from pyspark.sql import functions as F

from threatscope.operators import label_model
from threatscope.sources.tables import netlogs


def test_held_out_accuracy(spark, sf_dir):
    logs = netlogs(spark, sf_dir)
    train, test = label_model.holdout_split(label_model.trusted_rows(logs))
    model = label_model.train_threat_label_model(train)
    scored = label_model.predict_threat_labels(model, test)
    m = label_model.label_accuracy(scored).first()
    assert m["rows"] == test.count() > 1000
    assert m["accuracy"] > m["majority_share"] + 0.02, m


def test_untrusted_rows_get_a_label(spark, small_dir):
    logs = netlogs(spark, small_dir)
    model = label_model.train_threat_label_model(logs, max_iter=10)
    untrusted = label_model.untrusted_rows(logs)
    out = label_model.predict_threat_labels(model, untrusted).collect()
    assert len(out) == untrusted.count() > 0
    assert {r["predicted_label"] for r in out} <= set(label_model.TRUSTED_LABELS)


def test_training_rows_are_spread_over_small_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(label_model, "ROWS_PER_FILE", 500, raising=False)
    fit, sizes = label_model.Pipeline.fit, []

    def spied(self, features):
        sizes.extend(r["count"] for r in features.groupBy(F.input_file_name()).count().collect())
        return fit(self, features)

    monkeypatch.setattr(label_model.Pipeline, "fit", spied)
    logs = netlogs(spark, small_dir)
    label_model.train_threat_label_model(logs, max_iter=1)
    assert sum(sizes) == label_model.trusted_rows(logs).count() > 1000
    assert max(sizes) <= 500
