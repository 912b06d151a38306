"""Order-free comparison of DataFrames with expected rows."""

import math
from collections import defaultdict


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _split(row, columns):
    exact, approx = [], []
    for c in columns:
        v = row.get(c)
        if isinstance(v, float) and not math.isnan(v):
            exact.append("<float>")
            approx.append(v)
        else:
            exact.append("NaN" if isinstance(v, float) else v)
            approx.append(None)
    return tuple(exact), approx


def _close(a, b, rel):
    return all(x is None and y is None or (x is not None and y is not None and
                                            math.isclose(x, y, rel_tol=rel, abs_tol=rel))
               for x, y in zip(a, b))


def assert_same_rows(actual, expected, columns=None, rel=1e-9):
    """Equal as multisets; floats compared with a relative tolerance."""
    if hasattr(actual, "collect"):
        actual = rows_of(actual)
    columns = columns or sorted(expected[0].keys() if expected else (actual[0].keys() if actual else []))
    groups = defaultdict(lambda: ([], []))
    for r in actual:
        key, floats = _split(r, columns)
        groups[key][0].append(floats)
    for r in expected:
        key, floats = _split(r, columns)
        groups[key][1].append(floats)
    problems = []
    for key, (got, want) in groups.items():
        if len(got) != len(want):
            problems.append((key, len(got), len(want)))
            continue
        keyf = lambda fl: [(-math.inf if x is None else x) for x in fl]
        for g, w in zip(sorted(got, key=keyf), sorted(want, key=keyf)):
            if not _close(g, w, rel):
                problems.append((key, g, w))
                break
    assert not problems, f"{len(problems)} mismatching groups, e.g. {problems[:2]}"
