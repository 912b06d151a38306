"""Tables whose result SQL can state, compared with DuckDB running that SQL on the same files."""

import os

import duckdb
import pytest

from calltone.operators import audit, merge
from calltone.plans import tables as T
from calltone.sources import landing
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

CASES = [
    (T.land_transcripts, landing.LANDED_TRANSCRIPTS_SQL),
    (T.land_classifier_labels, landing.LANDED_LABELS_SQL),
    (T.dedupe_transcripts, merge.DISTINCT_TRANSCRIPTS_SQL),
    (T.dedupe_classifier_labels, merge.DISTINCT_LABELS_SQL),
    (T.normalize_classifier_labels, merge.NORMALIZED_LABELS_SQL),
    (T.call_key_conflicts, audit.CALL_KEY_CONFLICTS_SQL),
    (T.company_name_variants, audit.COMPANY_NAME_VARIANTS_SQL),
    (T.missing_quarters, audit.MISSING_QUARTERS_SQL),
]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in ("transcripts", "finbert_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, build, sql):
    folder = data_dir(name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    got = build(spark, folder)
    expected = duckdb_rows(folder, sql)
    assert_same_rows(rows_of(got), expected, got.columns)
