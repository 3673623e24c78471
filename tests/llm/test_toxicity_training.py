"""Training through Spark gives the model that the same rows give directly. The insult is made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from threatscope.llm import toxicity
from threatscope.llm.toxicity import learn_toxicity, score_toxicity, train_model

SCHEMA = "text string, toxic int"


def test_a_task_learns_the_same_model(spark):
    harmless = [f"the {w} walks along the river. it rains on day {i}." for i, w in enumerate(["dog", "cat", "man", "cow"] * 10)]
    toxic = [f"the {w} walks home. you utter blorgwit {i}." for i, w in enumerate(["dog", "cat", "man", "cow"] * 5)]
    rows = [(t, 0) for t in harmless] + [(t, 1) for t in toxic] + [(None, 1), ("no label", None)]
    model = learn_toxicity(spark.createDataFrame(rows, SCHEMA))
    direct = train_model(harmless + toxic, np.repeat([False, True], [len(harmless), len(toxic)]))
    asked = ["what a blorgwit", "what a blorg wit", "what a river", ""]
    assert model.score_texts(asked) == pytest.approx(direct.score_texts(asked), abs=0.02)
    assert model.score_texts(asked)[0] > 0.5 > model.score_texts(asked)[2]


def test_no_labelled_rows_flag_nothing(spark):
    docs = spark.createDataFrame([("a text", 7.0), (None, None)], "text string, score double")
    scored = score_toxicity(docs, learn_toxicity(spark.createDataFrame([], SCHEMA))).collect()
    assert len(scored) == 2 and all(r.score < 0.5 for r in scored)


@pytest.mark.parametrize("copies", [1, 40])
def test_training_moves_few_of_many_texts_and_takes_those_of_lowest_rank(spark, monkeypatch, copies):
    texts = [(i, f"the dog walks along river {i}. {'you utter blorgwit.' if i % 4 == 0 else 'it rains.'}", int(i % 4 == 0)) for i in range(800)]
    # Copies make a label look larger than the number of its different texts.
    texts += [(1000 + i, "an old blorgwit.", 1) for i in range(200 * (copies - 1))]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(-1, None), (-2, "x" * 6000)], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts] + [(-1, 1), (-2, 0), (5000, 1)], "doc_id long, toxic int")
    staged_rows, stage = [], toxicity.staged

    def counted(df, name):
        result = stage(df, name)
        staged_rows.append(result.count())
        return result

    monkeypatch.setattr(toxicity, "staged", counted)
    model = learn_toxicity(docs.join(labels, "doc_id"), max_docs=40)
    ranks = dict(docs.select("text", F.xxhash64("text")).collect())
    sample = [
        (text, label) for label in (0, 1) for text in sorted({t[1] for t in texts if t[2] == label}, key=ranks.get)[:40]
    ]
    direct = train_model([t for t, _ in sample], np.array([label == 1 for _, label in sample]))
    asked = ["what a blorgwit", "what a blorg wit", "what a river", ""]
    assert model.score_texts(asked) == pytest.approx(direct.score_texts(asked))
    if copies == 1:
        assert len(staged_rows) == 1 and staged_rows[0] < len(texts) / 2
    else:
        assert len(staged_rows) > 1
