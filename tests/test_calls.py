"""Reconciled calls, resolved speaker roles and the pretrained classifier (names and texts are made up)."""

import json
import random

import numpy as np
import pytest

from calltone.operators import blocks as B
from calltone.operators import calls as C
from calltone.operators import inference
from calltone.operators import scoring as S
from calltone.operators.merge import full_call_key
from calltone.plans import jobs
from calltone.schemas import CALL_KEY, CLASSIFIER_LABELS, TRANSCRIPTS
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

VALENCES = {"good": 2.0, "bad": -1.5}
VOCAB = B.Vocabulary(stop_words=("the",), lemmas={})


def landed(symbol, quarter, turns, name="Co"):
    payload = None if turns is None else json.dumps([{"speaker": s, "text": t} for s, t in turns])
    return (symbol, name, 1, 2021, quarter, None, None, payload)


def test_roles_come_from_labels_other_calls_and_introductions(spark):
    first = [("Operator", "Our first QUESTION comes from the line of Bo O'Neil-Ray. Next is Cy Dun."),
             ("operator", "A question from\nDi Fox"), ("Operator", "The next question is from J. P. (Jo) Low, please."),
             ("Bo O'Neil-Ray", "a"), ("Cy Dun", "a"), ("Di Fox", "a"), ("J. P. (Jo) Low", "a"), ("Ann Lee", "a"),
             (" ann lee ", "a"), ("An", "a"), ("Unknown", "a"), ("  ", "a"), ("Ed, Tiny Broker", "a"),
             ("Flo - Analyst", "a"), ("Someone", "question from Di Fox")]
    second = [("Ann Lee - CEO", "a"), ("Unknown CFO", "a"), ("Bo O'Neil-Ray", "a")]
    rows = [landed("A", 1, first), landed("A", 2, second), landed("A", 2, second), landed("B", 1, [("Ann Lee", "a")])]
    got = C.resolve_speaker_roles(spark.createDataFrame(rows, TRANSCRIPTS), ["tiny broker"])
    none = ("other", "none")
    expected = {
        ("A", 1): {"Operator": ("operator", "label"), "operator": ("operator", "label"),
                   "Bo O'Neil-Ray": ("analyst", "introduction"), "Cy Dun": none, "Di Fox": none,
                   "J. P. (Jo) Low": ("analyst", "introduction"), "Ann Lee": ("management", "other_call"),
                   " ann lee ": ("management", "other_call"), "An": none, "Unknown": none, "  ": none,
                   "Ed, Tiny Broker": ("analyst", "label"), "Flo - Analyst": ("analyst", "label"), "Someone": none},
        ("A", 2): {"Ann Lee - CEO": ("management", "label"), "Unknown CFO": ("management", "label"), "Bo O'Neil-Ray": none},
        ("B", 1): {"Ann Lee": none}}
    assert_same_rows(got, [{"symbol": symbol, "year": 2021, "quarter": quarter, "speaker": speaker, "role": role, "source": source}
                           for (symbol, quarter), speakers in expected.items() for speaker, (role, source) in speakers.items()])


def test_pretrained_labels_equal_those_of_single_texts(spark):
    files = spark.read.parquet(data_dir("sf0.001") + "/classifier_model.parquet")
    texts = ["profit rose", "", "loss " * 400, "weak demand hurt margins", None, "x"]
    blocks = spark.createDataFrame([(text,) for text in texts], "clean_text string").repartition(2)
    got = {row["clean_text"]: row for row in rows_of(inference.pretrained_classifier(files)(blocks))}
    content = {row.file: bytes(row.content) for row in files.collect()}
    names = json.loads(content["config.json"])["id2label"]
    model = inference.OnnxTextClassifier(content["model.onnx"], content["tokenizer.json"], range(3))
    for text in texts:
        if not text:
            assert (got[text]["finbert_sentiment"], got[text]["finbert_confidence"]) == ("neutral", 0.0)
            continue
        [logits] = model.logits([text], 256)
        assert got[text]["finbert_sentiment"] == names[str(np.argmax(logits))].lower()
        assert got[text]["finbert_confidence"] == pytest.approx(np.exp(logits).max() / np.exp(logits).sum(), abs=1e-5)
    with pytest.raises(ValueError, match="config.json"):
        inference.pretrained_classifier(files.where("file <> 'config.json'"))


def test_rule_scores_match_a_plain_loop(spark):
    model = S.RuleLexicon({"good": 1.9, "bad": -2.5}, {"highly": 0.293, "partly": -0.293}, {"hardly": -0.74})
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["good", "bad", "highly", "partly", "hardly", "market"], k=k)) for k in range(1, 40)]

    def score(words):
        total = 0.0
        for i, word in enumerate(words):
            v = model.valences.get(word, 0.0)
            for distance, share in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if v and i >= distance and (other := words[i - distance]) not in model.valences:
                    v += np.sign(v) * share * model.boosters.get(other, 0.0)
                    v *= model.negations.get(other, 1.0)
            total += v
        return total / (total * total + 15) ** 0.5

    got = rows_of(S.score_rules(spark.createDataFrame([(t,) for t in [*texts, "", None]], "clean_text string"), model))
    assert len(got) == len(texts) + 2
    for row in got:
        assert row["sentiment_vader"] == pytest.approx(score((row["clean_text"] or "").split()), abs=5.1e-5)


def test_dashboard_from_transcripts_alone(spark, scratch_dir):
    folder = data_dir("sf0.001")
    for _ in range(2):  # a rerun replaces all tables
        calls = rows_of(jobs.score_and_refresh_dashboard(spark, folder, scratch_dir))
    blocks = rows_of(full_call_key(spark.read.parquet(f"{scratch_dir}/blocks")).groupBy(*CALL_KEY).count())
    assert_same_rows([{**{k: c[k] for k in CALL_KEY}, "count": c["total_blocks"]} for c in calls], blocks)
    for call in calls:
        assert call["finbert_mean"] == pytest.approx(call["finbert_pos"] - call["finbert_neg"])
        assert call["finbert_pos"] + call["finbert_neg"] + call["finbert_neu"] == pytest.approx(1)


def test_rules_look_each_word_up_once(spark):
    model = S.RuleLexicon({"good": 1.9}, {"very": 0.3}, {"not": -0.74})
    scored = S.score_rules(spark.createDataFrame([("not very good",)], "clean_text string"), model)
    assert scored._jdf.queryExecution().analyzed().toString().count("crc32(") == 1
