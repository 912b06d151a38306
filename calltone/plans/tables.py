"""Named tables over an input folder.

Every function takes a SparkSession and a folder holding the inputs as
``<folder>/<table>.parquet`` (transcripts, finbert_labels and the resource
tables) and returns the named table as a DataFrame.  Tables whose job
writes its output do so under a fresh folder below the session's
checkpoint root and return what was stored.
"""

from pyspark.sql import DataFrame, SparkSession

from calltone.functions import rules
from calltone.operators import audit as A
from calltone.operators import blocks as B
from calltone.operators import calls as C
from calltone.operators import inference
from calltone.operators import merge as M
from calltone.operators import metrics as MT
from calltone.operators import questions as Q
from calltone.operators import report as R
from calltone.operators import scoring as S
from calltone.operators import turns as TU
from calltone.operators import wording as W
from calltone.plans import jobs
from calltone.plans.stages import Stages
from calltone.schemas import (BLOCK_KEY, BLOCKS, CALL_METRICS_V1, CALL_METRICS_V2, CLASSIFIED, LEXICON_SCORED,
                              ROLE_METRICS_V1, ROLE_SECTION_METRICS_V2, SCORED, TRANSCRIPTS,
                              CLASSIFIER_LABELS, column_names)
from calltone.session import checkpoint_root, list_children, new_run_folder
from calltone.streaming import incremental as I
from calltone.streaming import live_dashboard
from calltone.sources import landing


def _stages(spark, folder, with_labels=True) -> Stages:
    """Fresh lazy stages over ``folder``; each resource table is read when first needed."""
    return Stages.from_folder(spark, folder, with_labels=with_labels)


def _transcripts(spark, folder) -> DataFrame:
    return landing.land_transcripts(spark, f"{folder}/transcripts.parquet")


def _labels(spark, folder) -> DataFrame:
    return landing.land_classifier_labels(spark, f"{folder}/finbert_labels.parquet")


# ------------------------------------------------------------------ landing

def land_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript export landed as a typed Parquet table."""
    out = new_run_folder(spark, "transcripts")
    return jobs.materialize(_transcripts(spark, folder), out).select(*column_names(TRANSCRIPTS))


def land_classifier_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier output landed as a typed Parquet table."""
    out = new_run_folder(spark, "classifier_labels")
    return jobs.materialize(_labels(spark, folder), out).select(*column_names(CLASSIFIER_LABELS))


def dedupe_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "transcripts_deduplicated")
    return jobs.materialize(M.dedupe_rows(_transcripts(spark, folder)), out)


def dedupe_classifier_labels(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "classifier_labels_deduplicated")
    return jobs.materialize(M.dedupe_rows(_labels(spark, folder)), out)


def normalize_classifier_labels(spark: SparkSession, folder: str) -> DataFrame:
    return M.normalize_classifier_labels(_labels(spark, folder))


# ------------------------------------------------------------------- blocks

def extract_turns(spark: SparkSession, folder: str) -> DataFrame:
    return TU.extract_turns(_transcripts(spark, folder))


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "quarantine")
    return jobs.materialize(TU.quarantine_bad_payloads(_transcripts(spark, folder)), out)


def clean_block_text(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder, False).cleaned_turns


def build_speaker_blocks(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "blocks")
    return jobs.materialize(_stages(spark, folder, False).blocks, out).select(*column_names(BLOCKS))


def label_roles_v1(spark: SparkSession, folder: str) -> DataFrame:
    return B.label_roles_v1(_stages(spark, folder, False).turns)


def relabel_roles_v2(spark: SparkSession, folder: str) -> DataFrame:
    return B.relabel_roles_v2(_stages(spark, folder, False).blocks)


def detect_sections(spark: SparkSession, folder: str) -> DataFrame:
    return B.detect_sections(_stages(spark, folder, False).blocks)


def role_changes_v1_v2(spark: SparkSession, folder: str) -> DataFrame:
    return B.role_changes_v1_v2(B.relabel_roles_v2(_stages(spark, folder, False).blocks))


def speaker_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per company quarter, analysts new to its calls, returning, and gone since the previous quarter."""
    checkpoint_root(spark)
    return A.speaker_turnover(B.relabel_roles_v2(_stages(spark, folder, False).blocks),
                              keep=lambda df: df.checkpoint(eager=True))


def short_turn_drop_rate(spark: SparkSession, folder: str) -> DataFrame:
    return B.short_turn_drop_rate(_stages(spark, folder, False).cleaned_turns)


def approx_distinct_speakers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_speakers(TU.extract_turns(_transcripts(spark, folder), ["symbol"]))


# ------------------------------------------------------------------- scores

def score_blocks_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "lexicon_scored")
    return jobs.materialize(_stages(spark, folder, False).lexicon_scored, out).select(
        *column_names(LEXICON_SCORED))


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per call, the share of cleaned words the lexicon scores."""
    stages = _stages(spark, folder, False)
    return S.lexicon_coverage(stages.blocks, stages.lexicon)


def classify_blocks_linear(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "classified")
    return jobs.materialize(_stages(spark, folder, False).classified, out).select(*column_names(CLASSIFIED))


def score_blocks_vader_original(spark: SparkSession, folder: str) -> DataFrame:
    """Every block scored by the rule-based analyzer with the word list of ``vader_lexicon``."""
    s = _stages(spark, folder, False)
    scored = S.score_rules(s.blocks, S.rule_lexicon(s.resources.vader_lexicon))
    return jobs.materialize(scored.select(*column_names(LEXICON_SCORED)), new_run_folder(spark, "rule_scored"))


def classify_blocks_pretrained(spark: SparkSession, folder: str) -> DataFrame:
    """Every block labelled by the transformer classifier of ``classifier_model``, written and read back."""
    s = _stages(spark, folder, False)
    labelled = inference.pretrained_classifier(s.resources.classifier_model)(s.blocks)
    return jobs.materialize(labelled.select(*column_names(CLASSIFIED)), new_run_folder(spark, "classified_pretrained"))


def merge_block_scores(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "scored_blocks")
    return jobs.store_scored_blocks(_stages(spark, folder), out)


def reconcile_calls(spark: SparkSession, folder: str) -> DataFrame:
    """One row per call from its most complete transcript; its scored blocks are written first."""
    s = _stages(spark, folder)
    out = new_run_folder(spark, "reconciled_blocks")
    blocks = C.reconciled_blocks(s.transcripts, s.labels, s.vocabulary, s.lexicon,
                                 keep=lambda df: df.checkpoint(eager=True))
    return C.reconciled_calls(jobs.materialize(blocks, out))


def resolve_speaker_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles of all speakers, also of those whom only other calls or the operator identify."""
    s = _stages(spark, folder, False)
    aliases = [r.alias for r in s.resources.research_firms.select("alias").dropna().collect()]
    return C.resolve_speaker_roles(s.transcripts, aliases)


def question_answer_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Every analyst question with the length and tone of the answer it got."""
    s = _stages(spark, folder, False)
    return Q.question_answer_tone(s.transcripts, s.vocabulary, s.lexicon)


def unmatched_blocks_and_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    checkpoint_root(spark)
    return M.unmatched_blocks_and_labels(s.blocks, s.labels, keep=lambda df: df.checkpoint(eager=True))


# ------------------------------------------------------------------ metrics

def role_metrics_v1(spark: SparkSession, folder: str) -> DataFrame:
    """The first-version role table, written and read back."""
    out = new_run_folder(spark, "role_metrics_v1")
    return jobs.materialize(_stages(spark, folder).role_metrics_v1.select(*column_names(ROLE_METRICS_V1)), out)


def role_gaps_v1(spark: SparkSession, folder: str) -> DataFrame:
    return MT.role_gaps_v1(_stages(spark, folder).role_metrics_v1)


def call_metrics_v1(spark: SparkSession, folder: str) -> DataFrame:
    """The first-version call table, written and read back."""
    out = new_run_folder(spark, "call_metrics_v1")
    return jobs.materialize(_stages(spark, folder).call_metrics_v1.select(*column_names(CALL_METRICS_V1)), out)


def role_section_metrics_v2(spark: SparkSession, folder: str) -> DataFrame:
    """The role-section table, written and read back."""
    out = new_run_folder(spark, "role_section_metrics_v2")
    return jobs.materialize(
        _stages(spark, folder).role_section_metrics.select(*column_names(ROLE_SECTION_METRICS_V2)), out)


def role_gaps_v2(spark: SparkSession, folder: str) -> DataFrame:
    return MT.role_gaps_v2(_stages(spark, folder).role_section_metrics)


def call_metrics_v2(spark: SparkSession, folder: str) -> DataFrame:
    """The call-level dashboard table, written and read back."""
    out = new_run_folder(spark, "call_metrics_v2")
    return jobs.materialize(_stages(spark, folder).call_metrics.select(*column_names(CALL_METRICS_V2)), out)


def label_distribution_v2(spark: SparkSession, folder: str) -> DataFrame:
    return MT.label_distribution_v2(_stages(spark, folder).weighted)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every stage, computed from stored blocks and checkpointed sums."""
    s = _stages(spark, folder)
    blocks = jobs.materialize(s.blocks, new_run_folder(spark, "stage_blocks"))
    stored = s.with_blocks(blocks)
    stored.__dict__["weighted"] = stored.__dict__["call_pairs"] = stored.weighted.checkpoint(eager=True)
    stored.__dict__["role_section_sums"] = stored.role_section_sums.checkpoint(eager=True)
    return A.stage_counts([
        ("transcripts", s.transcripts, len(TRANSCRIPTS.fields)),
        ("blocks", blocks, len(BLOCKS.fields)),
        ("lexicon_scored", stored.lexicon_scored, len(LEXICON_SCORED.fields)),
        ("classifier_labels", s.labels, len(CLASSIFIER_LABELS.fields)),
    ]).unionByName(A.weighted_count(stored.weighted, "scored", len(SCORED.fields))).unionByName(A.stage_counts([
        ("role_metrics_v1", stored.role_metrics_v1, len(ROLE_METRICS_V1.fields)),
        ("call_metrics_v1", stored.call_metrics_v1, len(CALL_METRICS_V1.fields)),
        ("role_metrics_v2", stored.role_section_metrics, len(ROLE_SECTION_METRICS_V2.fields)),
        ("call_metrics_v2", stored.call_metrics, len(CALL_METRICS_V2.fields)),
    ]))


def score_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.score_quality_report(_stages(spark, folder).weighted)


def model_agreement_by_call(spark: SparkSession, folder: str) -> DataFrame:
    return A.model_agreement_by_call(_stages(spark, folder).weighted)


def speaker_tone_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.speaker_tone_history(_stages(spark, folder).weighted)


def approx_vader_quantiles_by_role(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    # The role is taken from the text before the join, so that no text is shuffled.
    blocks = s.lexicon_scored.select(*BLOCK_KEY, "sentiment_vader",
                                     rules.role_v2("speaker", "clean_text").alias("speaker_role_v2"))
    labels = s.labels.select(*BLOCK_KEY)
    scored = blocks.join(labels, M.null_safe_condition(blocks, labels, BLOCK_KEY))
    return A.approx_vader_quantiles_by_role(scored.select("speaker_role_v2", "sentiment_vader"))


# ------------------------------------------------------------ batch jobs

def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.refresh_dashboard_tables(spark, folder, new_run_folder(spark, "dashboard"))


def score_and_refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard tables from transcripts alone, scored by both original kinds of model."""
    return jobs.score_and_refresh_dashboard(spark, folder, new_run_folder(spark, "dashboard_scored"))


def refresh_v1_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.refresh_v1_tables(spark, folder, new_run_folder(spark, "dashboard_v1"))


def export_call_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_call_metrics_csv(spark, _summary(spark, folder).call_metrics,
                                        new_run_folder(spark, "call_metrics_csv"))


def export_role_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_role_metrics_csv(spark, _summary(spark, folder).role_section_metrics,
                                        new_run_folder(spark, "role_metrics_csv"))


def publish_dashboard_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both CSV files of the reporting tool, published together, with their row counts."""
    return jobs.publish_dashboard_files(spark, folder, new_run_folder(spark, "dashboard_files"))


def train_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Labels predicted for the test quarters and for blocks that the classifier missed."""
    return jobs.train_label_model(spark, folder, new_run_folder(spark, "label_model"))


def partitioned_scored_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_scored_partitions(_stages(spark, folder).scored.select(*column_names(SCORED)),
                                        new_run_folder(spark, "scored_by_quarter"))


# -------------------------------------------------------- incremental jobs

def _transcript_files(spark: SparkSession, folder: str, name: str = "transcripts") -> tuple[str, str]:
    """(folder, name pattern) of a table's files: one file, or a table of part files."""
    table = f"{folder}/{name}.parquet"
    is_folder = any(child != f"{name}.parquet" for child in list_children(spark, table))
    return (table, "*.parquet") if is_folder else (folder, f"{name}*.parquet")


def incremental_speaker_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks built by the streaming job from the transcript files of ``folder``."""
    run = new_run_folder(spark, "incremental_blocks")
    source, pattern = _transcript_files(spark, folder)
    I.validate_transcript_folder(spark, source, pattern)
    stages = _stages(spark, folder, False)
    I.incremental_speaker_blocks(spark, source, f"{run}/blocks", f"{run}/progress", stages.vocabulary,
                                 glob=pattern)
    return spark.read.parquet(f"{run}/blocks").select(*column_names(BLOCKS))


def _stream_blocks(spark, folder, run):
    stages = _stages(spark, folder, False)
    source, pattern = _transcript_files(spark, folder)
    I.validate_transcript_folder(spark, source, pattern)
    I.incremental_speaker_blocks(spark, source, f"{run}/blocks", f"{run}/blocks_progress", stages.vocabulary,
                                 glob=pattern)
    return stages


def incremental_lexicon_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks streamed from the transcripts, then scored by the incremental lexicon job."""
    run = new_run_folder(spark, "incremental_lexicon")
    stages = _stream_blocks(spark, folder, run)
    I.incremental_lexicon_scores(spark, f"{run}/blocks", f"{run}/scored", f"{run}/scored_progress",
                                 stages.lexicon)
    return spark.read.parquet(f"{run}/scored").select(*column_names(LEXICON_SCORED))


def incremental_block_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks streamed from the transcripts, then scored by both scorers incrementally."""
    run = new_run_folder(spark, "incremental_scores")
    stages = _stream_blocks(spark, folder, run)
    I.incremental_block_scores(spark, f"{run}/blocks", f"{run}/scored", f"{run}/scored_progress",
                               stages.lexicon, stages.classifier)
    return spark.read.parquet(f"{run}/scored").select(*column_names(SCORED))


def incremental_classifier_pretrained(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks streamed from the transcripts, then labelled by the exported transformer incrementally."""
    run = new_run_folder(spark, "incremental_pretrained")
    stages = _stream_blocks(spark, folder, run)
    classify = inference.pretrained_classifier(stages.resources.classifier_model)
    I.incremental_model_labels(spark, f"{run}/blocks", f"{run}/labelled", f"{run}/labelled_progress", classify)
    return spark.read.parquet(f"{run}/labelled").select(*column_names(CLASSIFIED))


def streaming_call_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Scored blocks stored as files, read back as a stream into the live call-level table."""
    run = new_run_folder(spark, "streaming_calls")
    jobs.materialize(_stages(spark, folder).scored.select(*column_names(SCORED)), f"{run}/scored")
    I.streaming_call_metrics(spark, f"{run}/scored", f"{run}/calls", f"{run}/progress")
    return I.current_call_metrics(spark, f"{run}/calls").select(*column_names(CALL_METRICS_V2))


def live_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts and labels read as two streams into both dashboard tables; the role-section table."""
    run = new_run_folder(spark, "live_dashboard")
    stages = _stages(spark, folder)
    live_dashboard.live_dashboard_tables(
        spark, _transcript_files(spark, folder), _transcript_files(spark, folder, "finbert_labels"),
        f"{run}/tables", f"{run}/progress", stages.vocabulary, stages.lexicon)
    return live_dashboard.current_tables(spark, f"{run}/tables")[0]


def upsert_call_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Transcript versions streamed into a block table keyed by call, one version per call."""
    run = new_run_folder(spark, "upserted_blocks")
    stages = _stages(spark, folder, False)
    source, pattern = _transcript_files(spark, folder)
    I.validate_transcript_folder(spark, source, pattern)
    I.upsert_call_blocks(spark, source, f"{run}/blocks", f"{run}/progress", stages.vocabulary,
                         glob=pattern)
    return I.current_call_blocks(spark, f"{run}/blocks")


# -------------------------------------------------------- dashboard measures

def _summary(spark, folder) -> Stages:
    """Stages whose role-section sums are checkpointed.

    Some measures read the call and role-section tables more than once (a
    histogram and the calls it ranks, a baseline and the calls it compares),
    and a sorted export reads its input twice (the range partitioner samples
    it first); checkpointing their common source in the shared checkpoint
    folder runs the block pipeline once and cuts the lineage.
    """
    checkpoint_root(spark)
    stages = _stages(spark, folder)
    summary = Stages(stages.transcripts, stages.resources, stages.labels)
    summary.__dict__.update({k: stages.__dict__[k] for k in ("vocabulary", "lexicon", "classifier")
                             if k in stages.__dict__})
    summary.__dict__["role_section_sums"] = stages.role_section_sums.checkpoint(eager=True)
    return summary


def _cm(spark, folder):
    """The call table for a measure that reads it once (no checkpoint needed)."""
    return _stages(spark, folder).call_metrics


def _rm(spark, folder):
    """The role-section table for a measure that reads it once."""
    return _stages(spark, folder).role_section_metrics


def _cm_shared(spark, folder):
    """The call table for a measure that reads it more than once, from checkpointed sums."""
    return _summary(spark, folder).call_metrics


def slice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.slice_metrics(_rm(spark, folder))


def add_call_key(spark, folder):
    return R.add_call_key(_cm(spark, folder))


def dashboard_for_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the dashboard's measures for all third fiscal quarters against its own baseline."""
    return R.dashboard_for_selection(_rm(spark, folder), quarters=[3])


def early_warning_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Company quarters with their recent past, and whether their tone falls far below it."""
    return R.early_warning_quarters(_cm(spark, folder))


def analyst_tone_by_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Calls covered and mean tone of the questions of each research firm's analysts."""
    s = _stages(spark, folder)
    firms = {r.alias: r.firm for r in s.resources.research_firms.dropna().collect()}
    return R.analyst_tone_by_firm(s.weighted, firms)


def company_language_change(spark: SparkSession, folder: str) -> DataFrame:
    """How far each company's own wording moved from the fiscal quarter before."""
    return W.company_language_change(_stages(spark, folder, False).blocks)


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The terms that spread most across companies in each fiscal quarter."""
    return W.emerging_terms(_stages(spark, folder, False).blocks)


def tone_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The words that moved each company's lexicon tone from one fiscal quarter to the next."""
    s = _stages(spark, folder, False)
    return W.tone_change_drivers(s.blocks, s.lexicon)


def kpi_summary(spark, folder):
    return R.kpi_summary(_cm(spark, folder))


def kpi_by_company(spark, folder):
    return R.kpi_by_company(_cm(spark, folder))


def sentiment_trend(spark, folder):
    return R.sentiment_trend(_cm(spark, folder))


def compare_roles(spark, folder):
    return R.compare_roles(_rm(spark, folder))


def role_gap_trend(spark, folder):
    return R.role_gap_trend(_rm(spark, folder))


def compare_sections(spark, folder):
    return R.compare_sections(_rm(spark, folder))


def sentiment_mix(spark, folder):
    return R.sentiment_mix(_cm(spark, folder))


def sentiment_mix_trend(spark, folder):
    return R.sentiment_mix_trend(_cm(spark, folder))


def role_insights(spark, folder):
    return R.role_insights(_rm(spark, folder))


def management_under_questions(spark, folder):
    return R.management_under_questions(_rm(spark, folder))


def company_tone_volatility(spark, folder):
    return R.company_tone_volatility(_cm(spark, folder))


def gap_percentile(spark, folder):
    return R.gap_percentile(_cm_shared(spark, folder))


def approx_gap_percentile(spark, folder):
    return R.approx_gap_percentile(_cm_shared(spark, folder))


def baseline_delta(spark, folder):
    return R.baseline_delta(_cm_shared(spark, folder))


def qoq_momentum(spark, folder):
    return R.qoq_momentum(_cm_shared(spark, folder))


def call_extremes(spark, folder):
    return R.call_extremes(_cm(spark, folder))


def confidence_band(spark, folder):
    return R.confidence_band(_cm(spark, folder))


def model_disagreement(spark, folder):
    return R.model_disagreement(_cm(spark, folder))


def top_swings(spark, folder):
    return R.top_swings(_cm_shared(spark, folder))


def company_quarter_panel(spark, folder):
    s = _summary(spark, folder)
    return R.company_quarter_panel(s.call_metrics, s.role_section_metrics)


def qa_share_by_call(spark, folder):
    s = _summary(spark, folder)
    return R.qa_share_by_call(s.call_metrics, s.role_section_metrics)


# -------------------------------------------------------------- input audits

def call_key_conflicts(spark, folder):
    return A.call_key_conflicts(_transcripts(spark, folder))


def company_name_variants(spark, folder):
    return A.company_name_variants(_transcripts(spark, folder))


def missing_quarters(spark, folder):
    return A.missing_quarters(_transcripts(spark, folder))
