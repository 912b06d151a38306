"""Live dashboard tables equal the batch tables, whatever lands first and wherever a run stops."""

import os

import pytest

from calltone.plans.stages import Stages
from calltone.streaming import live_dashboard as L
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stages(spark):
    return Stages.from_folder(spark, data_dir("odd"))


class Landing:
    """Source folders that receive the tables of ``stages`` in three parts each."""

    def __init__(self, stages, folder):
        self.stages, self.folder = stages, folder
        self.parts = {"transcripts": stages.transcripts.randomSplit([1.0] * 3, 1),
                      "labels": stages.labels.randomSplit([1.0] * 3, 2)}
        for name in self.parts:
            os.makedirs(f"{folder}/{name}")

    def land(self, name, part):
        self.parts[name][part].coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}")

    def run(self, **options):
        L.live_dashboard_tables(self.stages.transcripts.sparkSession, (f"{self.folder}/transcripts", None),
                                (f"{self.folder}/labels", None), f"{self.folder}/out", f"{self.folder}/progress",
                                self.stages.vocabulary, self.stages.lexicon, **options)

    def check(self):
        roles, calls = L.current_tables(self.stages.transcripts.sparkSession, f"{self.folder}/out")
        assert_same_rows(roles, rows_of(self.stages.role_section_metrics))
        assert_same_rows(calls, rows_of(self.stages.call_metrics))


@pytest.mark.parametrize("steps", [
    [["labels 0", "labels 1"], ["transcripts 0"], ["transcripts 1", "labels 2"], ["transcripts 2"]],
    [["transcripts 0", "transcripts 1", "transcripts 2"], ["labels 0", "labels 1", "labels 2"]]])
def test_any_order_of_arrival(stages, scratch_dir, steps):
    landing = Landing(stages, scratch_dir)
    for step in steps:
        for what in step:
            name, part = what.split()
            landing.land(name, int(part))
        landing.run(max_files=1, publish_every=2)
    landing.check()
    landing.run()  # nothing new
    landing.check()


def test_stop_after_writing_a_batch_doubles_nothing(stages, scratch_dir, monkeypatch):
    landing = Landing(stages, scratch_dir)
    for part in range(3):
        landing.land("transcripts", part)
        landing.land("labels", part)

    def power_cut(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(L, "publish", power_cut)
        with pytest.raises(Exception, match="stopped on purpose"):
            landing.run(max_files=1, publish_every=2)  # batch 1 is written but not recorded as done
    landing.run(max_files=1)
    landing.check()


def test_nothing_landed_gives_empty_tables(stages, scratch_dir):
    landing = Landing(stages, scratch_dir)
    landing.run()
    assert [t.count() for t in L.current_tables(stages.transcripts.sparkSession, f"{scratch_dir}/out")] == [0, 0]
