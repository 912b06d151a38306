"""Analyst questions and the answers they got."""

from pyspark.sql import DataFrame, functions as F

from calltone.functions import dictionary, rules
from calltone.operators import blocks as B
from calltone.operators import scoring as S
from calltone.schemas import CALL_KEY

# Turns of these roles end the answer to an earlier question.
NEXT_PART = ("analyst", "operator")


def question_answer_tone(transcripts: DataFrame, vocab: B.Vocabulary, lexicon: S.Lexicon) -> DataFrame:
    """One row per analyst turn with its tone, and the length and tone of the answer.

    The answer is every turn up to the next analyst or operator turn, whoever speaks, so executives
    labelled by bare name count.  Its tone is that of all its words together; null without an
    answer.  A transcript row landed repeatedly counts once, and rows that differ in any column
    count each by themselves.  Only roles, word counts and valence sums are shuffled, not texts.
    """
    texts = {"_content": F.sha2("content", 256), "_payload": F.sha2("structured_content", 256)}
    row = CALL_KEY + ["company_id", *texts]
    valence = F.expr(dictionary.sum_values_sql("split(clean_text, ' ')", lexicon.valences))
    turns = (B.cleaned_turns(transcripts.withColumns(texts), vocab, ["company_id", *texts])
             .select(*row, F.struct("block_idx", "speaker", rules.role_v2().alias("role"), "block_length",
                                    valence.alias("valence")).alias("turn")))
    # Equal rows have equal turns, so the set holds each turn of the transcript once.
    calls = turns.groupBy(*row).agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    after = F.expr("slice(turns, place + 2, size(turns))")
    end = F.array_position(F.transform(after, lambda t: t["role"].isin(*NEXT_PART)), True)
    answer = F.when(end > 0, F.slice(after, F.lit(1), (end - 1).cast("int"))).otherwise(after)
    questions = (calls.select(*CALL_KEY, "turns", F.posexplode("turns").alias("place", "question"))
                 .where(F.col("question.role") == "analyst")
                 .select(*CALL_KEY, "question", answer.alias("answer")))
    total = lambda field, zero: F.aggregate(F.col(f"answer.{field}"), F.lit(zero), lambda acc, x: acc + x)
    return questions.select(
        *CALL_KEY, F.col("question.block_idx").alias("question_idx"), F.col("question.speaker").alias("analyst"),
        S.compound(F.col("question.valence")).alias("question_tone"),
        F.size("answer").cast("long").alias("answer_turns"), total("block_length", 0).cast("long").alias("answer_words"),
        F.when(F.size("answer") > 0, S.compound(total("valence", 0.0))).alias("answer_tone"))
