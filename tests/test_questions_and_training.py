"""Questions with their answers, and the trained label model (speakers and texts are made up)."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from calltone.operators import blocks as B
from calltone.operators import scoring as S
from calltone.operators import training as T
from calltone.plans import jobs
from calltone.schemas import CLASSIFIER_LABELS, TRANSCRIPTS

LEXICON = {"good": 2.0, "bad": -1.5, "fine": 0.25}
VOCAB = B.Vocabulary(stop_words=("the",), lemmas={"fines": "fine"})
SPEAKERS = ["Operator", "Ann Lee - CEO", "Bo Unknown", "Cy Dun, Jefferies", "Di Ray - Goldman", None]
DATE = dt.datetime(2021, 2, 3, 16, 30)


def calls():
    rng = random.Random(3)
    rows = []
    for i in range(12):
        turns = [(rng.choice(SPEAKERS), " ".join(rng.choices(["good", "bad", "fines", "the", "market", "12"], k=rng.randint(1, 9))))
                 for _ in range(rng.choice([0, 1, 2, 9, 25]))]
        payload = json.dumps([{"speaker": s, "text": t} for s, t in turns])
        rows.append((("AB", None if i % 5 == 0 else "Co", i, 2020, 1 + i % 4, None if i % 7 == 0 else DATE, "c", payload), turns))
    return rows


WORDS = {"positive": ["growth", "record"], "negative": ["loss", "decline"], "neutral": ["report", "quarter"]}


def label_case(spark, folder, test_labels=None):
    """Calls of six quarters whose blocks carry two telling words; ``test_labels`` replaces the last four's labels."""
    rng = random.Random(5)
    transcripts, labels = [], []
    for call in range(60):
        year, quarter = 2020 + call % 6 // 4, 1 + call % 6 % 4
        texts = [rng.choice(list(WORDS)) for _ in range(8)]
        payload = [{"speaker": "Ann", "text": " ".join(rng.choices(WORDS[t], k=12) + ["market"] * 20)} for t in texts]
        transcripts.append((f"S{call}", "Co", call, year, quarter, DATE, None, json.dumps(payload)))
        for i, label in enumerate(texts[:7]):  # the last block has no label row
            if test_labels and call % 6 > 1:
                label = test_labels
            times = 2 if i == 0 else 1
            labels += [(f"S{call}", "Co", year, quarter, DATE, i, "Ann", "Positive" if i == 1 else label, 0.9)] * times
    spark.createDataFrame(transcripts, TRANSCRIPTS).write.parquet(f"{folder}/transcripts.parquet")
    spark.createDataFrame(labels, CLASSIFIER_LABELS).write.parquet(f"{folder}/finbert_labels.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{folder}/stop_words.parquet")
    spark.createDataFrame([("a", "b")], "form string, lemma string").write.parquet(f"{folder}/lemmas.parquet")


def test_label_model_learns_from_earlier_quarters_only(spark, scratch_dir):
    models = []
    for name, labels in (("true", None), ("false", "neutral")):
        label_case(spark, f"{scratch_dir}/{name}", labels)
        got = jobs.train_label_model(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/model_{name}")
        model = spark.read.parquet(f"{scratch_dir}/model_{name}/classifier_weights.parquet")
        models.append(sorted((r.token, [round(w, 6) for w in r.weights]) for r in model.collect()))
        accuracy = spark.read.parquet(f"{scratch_dir}/model_{name}/accuracy").first()
        assert accuracy.examples == 40 * 7  # of 7 label rows and a repeat, one is not exact
        if labels is None:
            assert accuracy.accuracy == 1.0
            # per call two blocks without a usable label, and in the test quarters all examples
            assert got.where("actual IS NULL").count() == 60 * 2
            assert got.where("actual IS NOT NULL").select("year", "quarter").distinct().count() == 4
            assert got.agg(F.min("confidence"), F.max("confidence")).first()[0] > 1 / 3
    assert models[0] == models[1]


@pytest.mark.parametrize("rows, likely", [([], {"positive"}), ([("good news", "negative", 3)], {"negative"})])
def test_few_labels_still_give_a_model(spark, rows, likely):
    weights, head = T.train(spark.createDataFrame(rows, "clean_text string, label string, times long"))
    text = spark.createDataFrame([("any text",)], "clean_text string")
    got = S.classify_linear(text, S.linear_model(weights, head)).first()
    assert got.finbert_sentiment in likely and got.finbert_confidence >= 1 / 3 - 1e-9
