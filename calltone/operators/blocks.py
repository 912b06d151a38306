"""Speaker blocks: cleaned, length-filtered, role-labelled turns.

Cleaning (``clean_block_text``) lowercases the raw text, cuts disclaimer
sentences, keeps words of at least three letters that are not stop words
(tested on the surface form) and replaces each by its lemma.  Stop words
and lemmas come from resource tables and are looked up inside the row
(see ``calltone.functions.dictionary``).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from calltone.functions import rules, text
from calltone.operators.turns import explode_turns
from calltone.schemas import CALL_KEY, column_names, BLOCKS

MIN_BLOCK_WORDS = 30


@dataclass(frozen=True)
class Vocabulary:
    """Stop words, and lemmas by their inflected forms."""

    stop_words: tuple
    lemmas: dict


def vocabulary(stop_words: DataFrame, lemmas: DataFrame) -> Vocabulary:
    """Reads both tables; rows with a null are ignored."""
    return Vocabulary(stop_words=tuple(r.word for r in stop_words.select("word").dropna().collect()),
                      lemmas={r.form: r.lemma for r in lemmas.select("form", "lemma").dropna().collect()})


def clean_words_sql(raw_text: str, vocab: Vocabulary) -> str:
    """SQL for the cleaned word array of a raw text."""
    return text.cleaned_words_sql(raw_text, vocab.stop_words, vocab.lemmas)


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("clean_text", F.array_join("_words", " "))
            .withColumn("block_length", F.size("_words"))
            .drop("_words"))


def clean_block_text(turns: DataFrame, vocab: Vocabulary, text_col: str = "raw_text") -> DataFrame:
    """Replace ``text_col`` by ``clean_text`` and ``block_length``.

    clean_text holds only ``a-z`` words joined by single spaces ('' when
    none); block_length is its word count.
    """
    words = F.expr(clean_words_sql(f"`{text_col}`", vocab))
    return _finish(turns.withColumn("_words", words).drop(text_col))


def cleaned_turns(transcripts: DataFrame, vocab: Vocabulary, keep_extra=()) -> DataFrame:
    """Every usable turn with its cleaned text, before the length filter.

    The cleaning runs inside the explode, so the length filter downstream
    reads the materialized word array instead of re-running the regular
    expressions.
    """
    keep = CALL_KEY + list(keep_extra)
    cleaned = (f"named_struct('block_idx', t.block_idx, 'speaker', t.speaker, "
               f"'_words', {clean_words_sql('t.raw_text', vocab)})")
    return _finish(explode_turns(transcripts, keep, cleaned))


def build_speaker_blocks(transcripts: DataFrame, vocab: Vocabulary,
                         min_words: int = MIN_BLOCK_WORDS, keep_extra=()) -> DataFrame:
    """Cleaned, role-labelled speaker blocks of at least ``min_words`` words.

    ``keep_extra`` names transcript columns to carry along after the block columns.
    """
    blocks = (cleaned_turns(transcripts, vocab, keep_extra)
              .where(F.col("block_length") >= min_words)
              .withColumn("speaker_role", rules.role_v1("speaker")))
    return blocks.select(*column_names(BLOCKS), *keep_extra)


def label_roles_v1(turns: DataFrame) -> DataFrame:
    """One row per distinct speaker label with its first-version role."""
    return (turns.select("speaker").distinct()
            .withColumn("speaker_role", rules.role_v1("speaker")))


def relabel_roles_v2(blocks: DataFrame) -> DataFrame:
    """Blocks with the second-version role next to the first-version one."""
    return blocks.select(*CALL_KEY, "block_idx", "speaker", "speaker_role",
                         rules.role_v2("speaker", "clean_text").alias("speaker_role_v2"))


def detect_sections(blocks: DataFrame) -> DataFrame:
    """Blocks marked Q&A or Prepared Remarks by question cues in their cleaned text."""
    return blocks.select(*CALL_KEY, "block_idx", rules.section("clean_text").alias("section"))


def role_changes_v1_v2(relabelled: DataFrame) -> DataFrame:
    """How many blocks move from each first-version role to each second-version role."""
    return relabelled.groupBy("speaker_role", "speaker_role_v2").agg(F.count(F.lit(1)).alias("blocks"))


def short_turn_drop_rate(turns_cleaned: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """Per call key (nulls as values), usable turns, those kept by the length filter, and the share."""
    kept = F.sum(F.when(F.col("block_length") >= min_words, 1).otherwise(0)).cast("long")
    return (turns_cleaned.groupBy(*CALL_KEY)
            .agg(F.count(F.lit(1)).alias("turns"), kept.alias("kept"))
            .withColumn("dropped", F.col("turns") - F.col("kept"))
            .withColumn("kept_share", F.col("kept") / F.col("turns")))
