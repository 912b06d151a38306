"""Measures that compare fiscal quarters, companies and firms, against plain Python over whole folders."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from calltone.operators import report as R
from calltone.operators import wording as W
from calltone.plans import tables as T
from tests.compare import assert_same_rows


def token_counts(blocks):
    """{(symbol, period): token counts} over blocks that differ in position, speaker or text."""
    distinct = {(b["symbol"], b["year"] * 4 + b["quarter"] - 1, b["block_idx"], b["speaker"], b["clean_text"]) for b in blocks}
    counts = defaultdict(Counter)
    for symbol, period, _, _, text in distinct:
        counts[symbol, period].update(text.split())
    return counts


def quarter(period):
    return {"year": period // 4, "quarter": period % 4 + 1}


def test_overlapping_aliases(spark):
    firms = {"blue": "Blue", "blue bank": "Blue Bank", "bank east": "East", "zeta": "Zeta", "acme": "Acme"}
    labels = [("Ann, BLUE BANK EAST", "East"), ("Bo - Blue Bank, Blue", "Blue Bank"), ("Cy (Zeta/Acme)", "Acme"), ("Di", None),
              (None, None)]
    df = spark.createDataFrame(labels, "speaker string, firm string")
    assert df.where(~R.firm_of(F.col("speaker"), firms).eqNullSafe(F.col("firm"))).count() == 0


def wmean(rows, measure):
    return sum(r[measure] * r["blocks"] for r in rows) / sum(r["blocks"] for r in rows) if rows else None


def test_early_warnings_use_only_the_past(spark):
    tones = {1: .5, 2: .4, 3: .6, 5: .5, 6: -.9, 7: .5, 9: .5, 14: .1, 15: .5, 16: .5, 17: .5, 18: .5, 30: 0.0}
    rows = [("AB", p // 4, p % 4 + 1, p, t) for p, t in tones.items()] + [("CD", 0, q, 0, .3) for q in range(1, 5)] + [("CD", 1, 1, 0, .1)]
    calls = spark.createDataFrame([(s, y, q, 3, t, t) for s, y, q, _, t in rows],
                                  "symbol string, year int, quarter int, total_blocks long, vader_mean double, finbert_mean double")
    expected = []
    for s, y, q, _, tone in rows:
        past = [t for s2, y2, q2, _, t in rows if s2 == s and 1 <= (y - y2) * 4 + q - q2 <= 8]
        row = {"symbol": s, "year": y, "quarter": q, "finbert": tone, "quarters": len(past), "expected": None,
               "spread": None, "deviation": None, "warning": False}
        if len(past) >= 4:
            row |= {"expected": statistics.mean(past), "spread": round(statistics.stdev(past), 9)}
            if row["spread"]:
                row["deviation"] = (tone - row["expected"]) / row["spread"]
                row["warning"] = row["deviation"] < -2
        expected.append(row)
    assert sum(r["warning"] for r in expected) == 1
    assert_same_rows(R.early_warning_quarters(calls), expected)
    before = [r for r in expected if r["year"] < 4]
    assert_same_rows(R.early_warning_quarters(calls.where("year < 4")), before)
