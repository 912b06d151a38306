"""Property tests: payloads in every notation give the turns they were made of; metrics ignore partitioning."""

import json
import os

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from calltone.operators import turns as TU
from calltone.plans.stages import Stages
from calltone.schemas import CALL_METRICS_V2, ROLE_SECTION_METRICS_V2, TRANSCRIPTS, column_names
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

# List items (made up for the test) and the turn that each gives: speaker and text, or None.
ITEMS = st.sampled_from([
    ({"speaker": "Ann - CEO", "text": "x"}, ("Ann - CEO", "x")),
    ({"name": "Bo", "content": "y", "other": 1}, ("Bo", "y")),
    ({"speaker": "", "name": "Cy", "text": "", "content": " z "}, ("Cy", " z ")),
    ({"speaker": None, "name": None, "text": None, "content": "it's \"so\""}, ("Unknown", "it's \"so\"")),
    ({"speaker": "Di", "text": "\u200b"}, ("Di", "\u200b")),
    ({"text": "é 漢", "content": "unused"}, ("Unknown", "é 漢")),
    ({"speaker": "Ed", "text": " \n"}, None),
    ({"speaker": "Ed", "text": " ", "content": "not reached"}, None),
    ({"speaker": "Ed", "text": 5}, None),
    ({"speaker": "Ed"}, None), ({}, None), (None, None), (3, None), ("str", None), ([1], None)])

# What may surround a list, and whether the list is found there.
WRAPPERS = st.sampled_from([
    (lambda items: items, True),
    (lambda items: {"call_id": 1, "segments": items}, True),
    (lambda items: {"dialogue": [{"text": "later key"}], "blocks": items}, True),
    (lambda items: {"segments": "not a list", "content": items}, True),
    (lambda items: {"segments": None, "dialogue": items}, True),
    (lambda items: {"turns": items}, False),
    (lambda items: {"segments": {"blocks": items}}, False)])


def _serialize(obj, style):
    if style == 0:
        return json.dumps(obj)
    if style == 1:
        return json.dumps(obj, ensure_ascii=False)
    return repr(obj)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(ITEMS, max_size=5), WRAPPERS, st.integers(0, 2)), min_size=1, max_size=40))
def test_json_and_python_payloads_give_their_turns(spark, batch):
    rows, expected = [], []
    for i, (items, (wrap, found), style) in enumerate(batch):
        rows.append((str(i), "N", 1, 2020, 1, None, None, _serialize(wrap([item for item, _ in items]), style)))
        turns = [(place, *turn) for place, (_, turn) in enumerate(items) if turn] if found else []
        expected.append((turns, "ok" if turns else "no_turns" if found else "no_list"))
    got = TU.parse_payloads(spark.createDataFrame(rows, TRANSCRIPTS)).select("symbol", "structured_content", "parsed")
    for r in got.collect():
        turns = [(t.block_idx, t.speaker, t.raw_text) for t in r.parsed.turns or []]
        assert (turns, r.parsed.reason) == expected[int(r.symbol)], r.structured_content


@pytest.mark.parametrize("parts", [1, 7])
def test_metrics_do_not_depend_on_partitioning(spark, parts):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd inputs missing")
    base = Stages.from_folder(spark, folder)
    shuffled = Stages(base.transcripts.repartition(parts), base.resources, base.labels.repartition(parts + 2))
    assert_same_rows(shuffled.call_metrics, rows_of(base.call_metrics), column_names(CALL_METRICS_V2))
    assert_same_rows(shuffled.role_section_metrics, rows_of(base.role_section_metrics),
                     column_names(ROLE_SECTION_METRICS_V2))


# Characters (made up for the test) whose lowercasing, width or whitespace class differ between
# engines, mixed with disclaimer phrases and ordinary words.
PIECES = st.sampled_from(["İ", "ß", "ſ", "K", "ﬁ", "é", "Ａ", "Σ", "ς", " ", " ", "\r", "\n", "\t",
                          "\x1c", "​", "7", "%", "'", "-", " ", "Safe Harbor", "safe harbor",
                          "Forward-Looking Statements", "forward looking statements", "growth", "Losses",
                          "the", "and", "question", "ab", "abc", "ZZZ"])
