"""Hand-written edge cases for payload parsing, cleaning, roles, scores and metrics.

All speaker names, firms, tickers and texts in this file are made up for the test.
"""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from calltone.functions import rules
from calltone.operators import blocks as B
from calltone.operators import merge as M
from calltone.operators import metrics as MT
from calltone.operators import scoring as S
from calltone.operators import turns as TU
from calltone.schemas import TRANSCRIPTS, CLASSIFIER_LABELS
from tests.compare import rows_of

DATE = dt.datetime(2021, 2, 3, 16, 30)


def transcripts(spark, payloads, symbol="ABCD"):
    rows = [(symbol, "Acme Inc.", 1, 2020, 4, DATE, None, p) for p in payloads]
    return spark.createDataFrame(rows, TRANSCRIPTS)


def turns(spark, payload):
    return [(r.block_idx, r.speaker, r.raw_text) for r in
            TU.extract_turns(transcripts(spark, [payload])).orderBy("block_idx").collect()]


@pytest.mark.parametrize("payload", [None, "not json", "[]", "", "N/A", '[{"speaker": "A", "text": "cut',
                                     '{"speaker": "A", "text": "a"}', '{"segments": [], "blocks": [{"text": "a"}]}',
                                     '[{"text": 5}, {"text": " ", "content": "b"}]', "null", "42", "('a', 'b')"])
def test_payloads_without_turns(spark, payload):
    assert turns(spark, payload) == []


def test_python_literal_with_none_speaker(spark):
    assert turns(spark, "[{'speaker': None, 'text': 'hi'}]") == [(0, "Unknown", "hi")]


def test_literal_payloads_are_handed_back_in_small_pieces():
    """A worker never holds the items of a whole batch of transcripts."""
    batches = [pa.array(["[{'text': 'hi'}]", None, "no list"] * 400), pa.array([], pa.string())]
    pieces = list(TU._literal_items.func(iter(batches)))
    assert max(map(len, pieces)) <= TU.PAYLOADS_AT_ONCE
    assert [row for piece in pieces for row in piece.to_pylist()] == [
        {"readable": True, "items": ['{"text": "hi"}']}, {"readable": None, "items": None},
        {"readable": False, "items": None}] * 400


def test_skipped_items_keep_positions(spark):
    assert turns(spark, '[1, {"name": "B", "text": "", "content": "b"}]') == [(1, "B", "b")]
    assert turns(spark, '[null, {"speaker": "", "name": "N", "text": 0, "content": "c"}]') == [(1, "N", "c")]


def test_wrapper_keys_in_order(spark):
    payload = '{"call_id": 1, "segments": "x", "dialogue": [{"speaker": "D", "text": "d"}]}'
    assert turns(spark, payload) == [(0, "D", "d")]
    payload = "{'content': [{'speaker': 'C', 'text': 'c'}], 'blocks': [{'speaker': 'B', 'text': 'b'}]}"
    assert turns(spark, payload) == [(0, "B", "b")]


def test_unicode_whitespace_text_is_blank(spark):
    payload = '[{"speaker": "A", "text": "\\u00a0\\u2003\\n"}, {"speaker": "B", "text": "\\u200b"}]'
    assert turns(spark, payload) == [(1, "B", "​")]


@pytest.mark.parametrize("payload, expected", [
    ('[{"speaker": "A", "text": "x"}, 3, {"name": "B", "content": "y"}]', [(0, "A", "x"), (2, "B", "y")]),
    ('{"blocks": [{"speaker": null, "text": "z"}], "a": {"b": [1]}}', [(0, "Unknown", "z")]),
    ('[{"text": [], "content": "e"}, {"text": {}, "content": "f"}, {"text": false, "content": "g"}]',
     [(0, "Unknown", "e"), (1, "Unknown", "f"), (2, "Unknown", "g")]),
    ('[{"text": {"a": 1}, "content": "h"}, {"text": [1], "content": "i"}, {"text": 0.0, "content": "j"}]',
     [(2, "Unknown", "j")]),
])
def test_turns_of_mixed_items(spark, payload, expected):
    assert turns(spark, payload) == expected


def test_text_after_the_payload_makes_it_unparsable(spark):
    item = '[{"speaker": "A", "text": "hello"}]'
    payloads = [f"{item} junk", f"{item} {item}", f'{item}, "end"', f"{item},", item]
    got = TU.parse_payloads(transcripts(spark, payloads)).select("structured_content", "parsed.reason").collect()
    assert {r[0]: r[1] for r in got} == {
        f"{item} junk": "unparsable", f"{item} {item}": "unparsable", f'{item}, "end"': "no_list",
        f"{item},": "no_list", item: "ok"}  # the Python reader takes a trailing comma for a tuple


def test_quarantine_reasons(spark):
    df = transcripts(spark, [None, "oops", "{}", "[]", '[{"text": "ok"}]', '"str"'])
    got = sorted(r.reason for r in TU.quarantine_bad_payloads(df).collect())
    assert got == sorted(["null", "unparsable", "no_list", "no_turns", "no_list"])


def clean(spark, text, stop=("the", "and"), lemmas=None):
    vocab = B.Vocabulary(stop_words=tuple(stop), lemmas=lemmas or {})
    df = spark.createDataFrame([(text,)], "raw_text string")
    r = B.clean_block_text(df, vocab).first()
    return r.clean_text, r.block_length


def test_disclaimer_cut_through_line_end(spark):
    assert clean(spark, "Good. Safe Harbor x\nnext") == ("good next", 2)
    assert clean(spark, "We FORWARD-looking statements here\nand Forward Looking Statements\rstill\nend") == (
        "end", 1)


def test_normalization_splits_words(spark):
    assert clean(spark, "Q3 café up 12%") == ("caf", 1)
    assert clean(spark, "don't ﬁnance ＡＢＣ naïve") == ("don nance", 2)


def test_stop_words_tested_on_surface_form(spark):
    assert clean(spark, "the losses and the gains", stop=("the", "and", "loss"), lemmas={"losses": "loss"}) == (
        "loss gains", 2)


def test_length_filter_boundary(spark):
    vocab = B.Vocabulary(stop_words=(), lemmas={})
    words = ["word%s" % chr(97 + i % 26) for i in range(30)]
    p29 = '[{"speaker": "A", "text": "%s"}]' % " ".join(words[:29])
    p30 = '[{"speaker": "A", "text": "%s"}]' % " ".join(words)
    got = B.build_speaker_blocks(transcripts(spark, [p29, p30]), vocab).collect()
    assert [r.block_length for r in got] == [30]


def test_roles(spark):
    df = spark.createDataFrame([("Coordinator",), ("Eli Cook",), ("VP, Goldman",), ("Unidentified Analyst",),
                                ("Dana Lee - Jefferies",), ("Pat Lane",), (None,)], "speaker string")
    got = {r.speaker: r.role for r in df.select("speaker", rules.role_v1("speaker").alias("role")).collect()}
    assert got == {"Coordinator": "operator", "Eli Cook": "management", "VP, Goldman": "management",
                   "Unidentified Analyst": "analyst", "Dana Lee - Jefferies": "other", "Pat Lane": "other",
                   None: "other"}


def test_role_v2_cue_needs_more_than_twenty_words(spark):
    w20 = " ".join(["question"] + ["word"] * 19)
    w21 = w20 + " word"
    df = spark.createDataFrame([("Pat Lane", w20), ("Pat Lane", w21), ("Unidentified Analyst", "plain text"),
                                ("Lee - Foo Ltd", "plain")], "speaker string, clean_text string")
    got = [r.r for r in df.select(rules.role_v2("speaker", "clean_text").alias("r")).collect()]
    assert got == ["other", "analyst", "other", "analyst"]
    sections = [r.s for r in df.select(rules.section("clean_text").alias("s")).collect()]
    assert sections == ["Q&A", "Q&A", "Prepared Remarks", "Prepared Remarks"]


def test_lexicon_score(spark):
    model = S.Lexicon(valences={"strong": 2.0, "growth": 1.5, "loss": -1.5})
    df = spark.createDataFrame([("strong growth",), ("",), (None,), ("   ",), ("loss loss other",)],
                               "clean_text string")
    got = [r.sentiment_vader for r in S.score_lexicon(df, model).collect()]
    assert got == [0.6705, 0.0, 0.0, 0.0, round(-3 / (9 + 15) ** 0.5, 4)]


def test_linear_classifier_blank_and_ties(spark):
    model = S.LinearModel(labels=("positive", "negative", "neutral"), biases=(0.0, 0.0, 0.0),
                          weights=({"up": 1.0}, {"down": 1.0}, {}))
    df = spark.createDataFrame([("up",), ("",), (None,), ("up down",), ("down",)], "clean_text string")
    got = [(r.finbert_sentiment, round(r.finbert_confidence, 6)) for r in S.classify_linear(df, model).collect()]
    e = 2.718281828459045
    assert got == [("positive", round(e / (e + 2), 6)), ("neutral", 0.0), ("neutral", 0.0),
                   ("positive", round(e / (2 * e + 1), 6)), ("negative", round(e / (e + 2), 6))]


def test_label_score_and_coercion(spark):
    df = spark.createDataFrame([("positive", 0.5), ("Positive", float("nan")), (" negative", None),
                                ("negative", 1.0), (None, 0.2)], "label string, conf double")
    got = [(r.s, r.c) for r in df.select(rules.label_score(F.col("label")).alias("s"),
                                         rules.zero_if_missing(F.col("conf")).alias("c")).collect()]
    assert got == [(1, 0.5), (0, 0.0), (0, 0.0), (-1, 1.0), (0, 0.2)]


def _blocks_and_labels(spark, blocks, labels):
    bschema = ("symbol string, company_name string, year int, quarter int, date timestamp_ntz, block_idx int, "
               "speaker string, speaker_role string, clean_text string, block_length int, sentiment_vader double")
    return spark.createDataFrame(blocks, bschema), spark.createDataFrame(labels, CLASSIFIER_LABELS)


def test_merge_fans_out_and_matches_nulls(spark):
    b = ("S", None, 2020, 1, DATE, 0, "A", "other", "text", 30, 0.5)
    lab = ("S", None, 2020, 1, DATE, 0, "A", "positive", 0.9)
    blocks, labels = _blocks_and_labels(spark, [b, b], [lab, lab])
    assert M.merge_scores(blocks, labels).count() == 4
    w = rows_of(MT.weighted_scored_blocks(blocks, labels))
    assert [r["_w"] for r in w] == [4]


def test_mean_of_section_means_gap(spark):
    rows, labels = [], []
    texts = {"prep": "plain words", "qa": "question " + "word " * 25}
    plan = [("Ana - CEO", "prep", "positive"), ("Ana - CEO", "prep", "positive"), ("Ana - CEO", "prep", "positive"),
            ("Ana - CEO", "qa", "neutral"), ("Ben - Goldman", "qa", "neutral")]
    for i, (speaker, kind, label) in enumerate(plan):
        role = rules_v1 = "management" if "CEO" in speaker else "analyst"
        rows.append(("S", "Acme", 2020, 1, DATE, i, speaker, rules_v1, texts[kind].strip(), 30, 0.0))
        labels.append(("S", "Acme", 2020, 1, DATE, i, speaker, label, 0.9))
    blocks, labels = _blocks_and_labels(spark, rows, labels)
    wsb = MT.weighted_scored_blocks(blocks, labels)
    v1 = rows_of(MT.role_gaps_v1(MT.role_metrics_v1(wsb)))[0]
    v2 = rows_of(MT.call_metrics_v2(MT.role_section_sums(wsb)))[0]
    assert v1["finbert_gap_mgmt_minus_analyst"] == 0.75
    assert v2["finbert_gap_mgmt_minus_analyst_v2"] == 0.5


def test_shares_with_null_label_and_null_key(spark):
    rows = [("S", "Acme", 2020, 1, DATE, 0, "A", "other", "t", 30, 0.1),
            ("S", "Acme", 2020, 1, DATE, 1, "A", "other", "t", 30, 0.3),
            ("S", None, 2020, 1, DATE, 2, "A", "other", "t", 30, 0.3)]
    labels = [("S", "Acme", 2020, 1, DATE, 0, "A", "positive", 0.9),
              ("S", "Acme", 2020, 1, DATE, 1, "A", None, None),
              ("S", None, 2020, 1, DATE, 2, "A", "negative", 0.9)]
    blocks, labels = _blocks_and_labels(spark, rows, labels)
    r = rows_of(MT.role_metrics_v1(MT.weighted_scored_blocks(blocks, labels)))
    assert len(r) == 1
    assert r[0]["finbert_pos"] == 0.5 and r[0]["finbert_neg"] == 0.0 and r[0]["finbert_neu"] == 0.0
    assert r[0]["finbert_avg_conf"] == 0.45 and r[0]["vader_median"] == 0.2
