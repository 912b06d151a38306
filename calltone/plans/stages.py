"""The batch job's stages, built lazily from one set of inputs.

``Stages`` wires the operators together the way the dashboard job runs
them: transcripts -> turns -> cleaned blocks -> lexicon score ->
classifier labels joined -> weighted scored blocks -> role-section sums ->
role-section and call tables.  Each property is a lazy DataFrame; nothing
runs until a job writes or collects one.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from calltone.operators import blocks as B
from calltone.operators import merge as M
from calltone.operators import metrics as MT
from calltone.operators import scoring as S
from calltone.operators import turns as TU
from calltone.sources import landing


class FolderResources:
    """The resource tables of a folder, each read (and checked) on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getattr__(self, name):
        if name not in landing.RESOURCE_COLUMNS:
            raise AttributeError(name)
        table = getattr(landing.load_resources(self._spark, self._folder, [name]), name)
        setattr(self, name, table)
        return table


class Stages:
    def __init__(self, transcripts: DataFrame, resources: landing.Resources, labels: DataFrame = None):
        self.transcripts = transcripts
        self.resources = resources
        self.labels = labels

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_labels: bool = True) -> "Stages":
        """Inputs stored as ``<folder>/<table>.parquet``."""
        transcripts = landing.land_transcripts(spark, f"{folder}/transcripts.parquet")
        labels = (landing.land_classifier_labels(spark, f"{folder}/finbert_labels.parquet")
                  if with_labels else None)
        return cls(transcripts, FolderResources(spark, folder), labels)

    # -------------------------------------------------------------- models
    @cached_property
    def vocabulary(self) -> B.Vocabulary:
        return B.vocabulary(self.resources.stop_words, self.resources.lemmas)

    @cached_property
    def lexicon(self) -> S.Lexicon:
        return S.lexicon(self.resources.lexicon)

    @cached_property
    def classifier(self) -> S.LinearModel:
        return S.linear_model(self.resources.classifier_weights, self.resources.classifier_head)

    # -------------------------------------------------------------- blocks
    @cached_property
    def turns(self) -> DataFrame:
        return TU.extract_turns(self.transcripts)

    @cached_property
    def cleaned_turns(self) -> DataFrame:
        return B.cleaned_turns(self.transcripts, self.vocabulary)

    @cached_property
    def blocks(self) -> DataFrame:
        return B.build_speaker_blocks(self.transcripts, self.vocabulary)

    def with_blocks(self, blocks: DataFrame) -> "Stages":
        """The same stages with blocks read from a stored table."""
        clone = Stages(self.transcripts, self.resources, self.labels)
        clone.__dict__.update({k: v for k, v in self.__dict__.items()
                               if k in ("vocabulary", "lexicon", "classifier")})
        clone.__dict__["blocks"] = blocks
        return clone

    # -------------------------------------------------------------- scores
    @cached_property
    def lexicon_scored(self) -> DataFrame:
        return S.score_lexicon(self.blocks, self.lexicon)

    @cached_property
    def classified(self) -> DataFrame:
        return S.classify_linear(self.blocks, self.classifier)

    @cached_property
    def scored(self) -> DataFrame:
        """merge_scores: every block/label pair, n*m rows for repeats."""
        return M.merge_scores(self.lexicon_scored, self.labels)

    @cached_property
    def weighted(self) -> DataFrame:
        return MT.weighted_scored_blocks(self.lexicon_scored, self.labels)

    @cached_property
    def call_pairs(self) -> DataFrame:
        """The weighted scored blocks that belong to a call, dealt by call."""
        return MT.call_pairs(self.lexicon_scored, self.labels)

    # ------------------------------------------------------------- metrics
    @cached_property
    def role_section_sums(self) -> DataFrame:
        return MT.role_section_sums(self.call_pairs)

    @cached_property
    def role_section_metrics(self) -> DataFrame:
        return MT.role_section_metrics_v2(self.role_section_sums)

    @cached_property
    def call_metrics(self) -> DataFrame:
        return MT.call_metrics_v2(self.role_section_sums)

    @cached_property
    def role_sums_v1(self) -> DataFrame:
        return MT.role_sums_v1(self.call_pairs)

    @cached_property
    def role_metrics_v1(self) -> DataFrame:
        return MT.role_metrics_v1_from_sums(self.role_sums_v1)

    @cached_property
    def call_metrics_v1(self) -> DataFrame:
        return MT.call_metrics_v1(self.role_sums_v1)
