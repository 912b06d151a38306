"""License signatures against texts they must and must not find (all texts are made up)."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from calltone.llm import license_scan as L

RULES = L.license_signatures()


def scanned(text, rules=RULES):
    plain = L.normalised(text)
    return [row[:3] for row in L._in_words(plain, L.resolved(L._detections(plain, rules)))]


@pytest.mark.parametrize("text, found", [
    ("Licensed under the Apache License, Version 2.0.", [("apache-2.0", 3, 7)]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", [("gpl-3.0", 0, 7)]),
    ("See https://opensource.org/licenses/MIT for the MIT licence.", [("mit", 2, 5), ("mit", 7, 9)]),
    ("GNU General Public License, then GNU Lesser General Public License v2.1",
     [("gpl", 0, 3), ("lgpl-2.1", 5, 11)]),
    ("CC BY-NC-SA 4.0", [("cc-by-nc-sa-4.0", 0, 5)]),
    ("Permitted by the council, submitted late, a license to fish", []),
    ("", []),
])
def test_surest_and_longest_detections_stay(text, found):
    assert scanned(text) == found


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
@pytest.mark.parametrize("rule", RULES, ids=lambda r: f"{r.label}-{r.priority}")
def test_keywords_never_hide_a_match(rule, data):
    inner = rule.signature.pattern.removeprefix(b"(?<![^ ])").removesuffix(b"(?![^ ])")
    match = data.draw(st.from_regex(re.compile(inner), fullmatch=True))
    assert rule.keyword in match if isinstance(rule.keyword, bytes) else rule.keyword.search(match)


spans = st.tuples(st.integers(0, 30), st.integers(1, 8), st.integers(1, 3), st.sampled_from("ab"))


@given(st.lists(spans, max_size=12))
def test_suppression_matches_all_pairs(raw):
    found = [L.Detection(s, s + n, p, label) for s, n, p, label in raw]
    kept = []
    for priority in (3, 2, 1):
        level = {d for d in found if d.priority == priority
                 and not any(k.start < d.end and d.start < k.end for k in kept)}
        kept += [d for d in level if not any(
            o.start <= d.start and d.end <= o.end and (o.start, -o.end, o.label) < (d.start, -d.end, d.label)
            for o in level)]
    assert L.resolved(found) == sorted(kept)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "MIT License " * 4000, None), (3, "MIT License " * 4000, None),
            (4, "Ärzte ohne CC BY 漢字", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = L.scan_licenses(docs)
    assert got.columns == ["doc_id", "text", "n_words", "licenses", "phrases"]
    counts = sorted((r.doc_id, r.n_words, len(r.licenses), len(r.phrases)) for r in got.collect())
    assert counts == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 8000, 4000, 4000), (3, 8000, 4000, 4000), (4, 4, 1, 1)]
    assert L.scan_licenses(docs.limit(0)).count() == 0
