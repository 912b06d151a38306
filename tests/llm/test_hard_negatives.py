"""Hard negatives against all pairs, and the score bounds against real scores."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from calltone.llm import hard_negatives as H


def all_pairs(rows, positives, negatives):
    usable = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    found = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = defaultdict(list)
        for b, (other, w) in usable.items():
            if a != b:
                scored[other == label].append((-sum(x * y for x, y in zip(v, w)), b))
        for score, p in sorted(scored[True])[:positives]:
            fits = [(s, n) for s, n in sorted(scored[False]) if 30 * -score <= 100 * -s <= 90 * -score]
            found |= {(a, p, rank, n, -score, -s) for rank, (s, n) in enumerate(fits[:negatives], 1)}
    return found


def rows_of(seed):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    same = rows[7][2]
    rows += [(1000 + i, i % 3, same) for i in range(60)]                       # ties
    rows += [(2000 + i, 1, [2.0 * x for x in same]) for i in range(0, 40, 5)]
    odd = [(3000, None, same), (3010, 1, None), (3020, 1, [None, 1.0]), (3030, 1, [math.nan]), (3040, 2, [math.inf]),
           (3050, 1, []), (3060, 2, [1.0, 2.0]), (3070, 0, [0.0] * 6), (None, 1, same), (50, 0, same), rows[20], rows[21]]
    return rows + odd


@pytest.mark.parametrize("blocks", [{}, {"anchors_per_block": 7, "rows_per_cell": 20}])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    rows = rows_of(len(blocks))
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                    "vec_id long, label int, embedding array<double>, id string, score int")
    got = H.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, **blocks)
    assert sorted(map(tuple, got.collect())) == sorted(all_pairs(rows, 3, 4))


def test_no_anchors_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    for rows in (vectors, vectors.limit(0)):
        assert H.hard_negatives(rows, F.col("vec_id") == 5).collect() == []


vectors = st.lists(st.lists(st.integers(-300, 300), min_size=3, max_size=3), min_size=4, max_size=12)


@given(vectors)
def test_bounds_hold_every_score(lists):
    rows = np.array(lists)
    references = H.spread_directions(rows.astype(float), 2)
    angles = np.arccos(np.clip(H.unit(rows.astype(float)) @ references.T, -1, 1)).astype(np.float32).astype(float)
    norms = np.linalg.norm(rows.astype(float), axis=1)
    lowest, highest = H.score_bounds(angles, norms, angles[2:], norms[2:])
    scores = rows @ rows[2:].T
    assert (lowest[:, None] <= scores).all() and (scores <= highest[:, None]).all()


def test_large_components_stay_exact():
    a = np.array([[2 ** 30, 1]])
    assert H.inner_products(a, a).tolist() == [[2 ** 60 + 1]]
