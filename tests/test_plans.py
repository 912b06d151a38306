"""Physical plans: one Python pass, pruned scans, no text in shuffles, no duplicated cleaning."""

import os
import re

import pytest

from calltone.plans.stages import Stages
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stages(spark):
    folder = data_dir("sf0.001")
    if not os.path.isdir(folder):
        pytest.skip("inputs missing")
    return Stages.from_folder(spark, folder)


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def node_inputs(plan: str, name: str):
    """Input column lists of every node called ``name`` in a formatted plan."""
    found = []
    for block in plan.split("\n\n"):
        header = block.strip().splitlines()[0] if block.strip() else ""
        if re.match(r"\(\d+\) " + name + r"\b", header):
            m = re.search(r"Input \[\d+\]: \[(.*)\]", block)
            found.append(m.group(1) if m else "")
    return found


def test_blocks_parse_once_and_clean_once(stages):
    plan = formatted(stages.blocks)
    assert plan.count("ArrowEvalPython") == 2  # tree line and node detail of the single Python pass
    assert "BatchEvalPython" not in plan
    filters = [b for b in plan.split("\n\n") if re.match(r"\(\d+\) Filter", b.strip())]
    assert all("regexp" not in b for b in filters)


def test_scan_reads_only_needed_columns(stages):
    plan = formatted(stages.call_metrics)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas and all("content:" not in s.replace("structured_content", "") for s in schemas)
    assert all("company_id" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(symbol)" in plan


def test_no_text_crosses_a_shuffle(stages):
    plan = formatted(stages.call_metrics)
    keyed = node_inputs(plan, "Exchange")
    assert keyed
    for cols in keyed:
        assert "clean_text" not in cols and "structured_content" not in cols and "raw_text" not in cols


def test_dictionary_lookups_need_no_shuffle(stages):
    plan = formatted(stages.lexicon_scored)
    assert "from_json" not in plan  # read once, by the planner
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("table", ["call_metrics", "call_metrics_v1", "role_section_metrics"])
def test_metrics_need_three_shuffles(spark, stages, table):
    """One each for blocks, labels and their pairs, also where neither side can be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = Stages(stages.transcripts, stages.resources, stages.labels)
        plan = formatted(getattr(fresh, table))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Broadcast" not in plan and len(node_inputs(plan, "Exchange")) == 3
