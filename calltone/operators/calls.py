"""One clean call per company quarter, and roles for speakers labelled by bare name."""

from pyspark.sql import DataFrame, Window, functions as F

from calltone.functions import rules
from calltone.functions.sqltext import contains_any, quote
from calltone.operators import blocks as B
from calltone.operators import scoring as S
from calltone.operators.turns import explode_turns

#: A call, whatever company name and date its rows carry.
QUARTER_KEY = ["symbol", "year", "quarter"]

# An operator hands over to an analyst within one sentence: "... question ... from <name>".
INTRODUCTION = r"question[^.?!\n]*from"
SAME_SENTENCE = r"[^.?!\n]*"
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def reconciled_blocks(transcripts: DataFrame, labels: DataFrame, vocab: B.Vocabulary, lexicon: S.Lexicon,
                      keep=lambda df: df) -> DataFrame:
    """Scored blocks of the one transcript that stands for each call, each with at most one label.

    Of a call's transcripts the one with the most blocks is taken; among equals the one whose
    payload is last in code-point order.  A block's label is the most confident one of its rows (a
    missing confidence counts as 0.0), then the alphabetically first, null last.  Landing any row
    again changes nothing.  ``versions`` counts the call's different payloads.  Rows without symbol,
    year or quarter belong to no call.

    Payloads are told apart by digest; only those of calls with equally long versions are compared
    as texts.  ``keep`` (for example a checkpoint) is applied to the versions, which are read twice.
    """
    digest = F.sha2("structured_content", 256)
    landed = transcripts.select(*QUARTER_KEY, "structured_content", digest.alias("_payload"))
    payloads = landed.groupBy(*QUARTER_KEY).agg(F.count_distinct("_payload").alias("versions"))
    blocks = S.score_lexicon(B.build_speaker_blocks(transcripts.withColumn("_payload", digest), vocab,
                                                    keep_extra=["_payload"]), lexicon)
    call = Window.partitionBy(*QUARTER_KEY)
    # Equal payloads have equal blocks, so the set holds each block of a version once.
    longest = keep(blocks.groupBy(*QUARTER_KEY, "_payload")
                   .agg(F.collect_set(F.struct("block_idx", "speaker", "sentiment_vader")).alias("blocks"))
                   .withColumn("_most", F.max(F.size("blocks")).over(call))
                   .where(F.size("blocks") == F.col("_most"))
                   .withColumn("_equals", F.count(F.lit(1)).over(call)))
    tied = longest.where("_equals > 1").select(*QUARTER_KEY, "_payload")
    last = (landed.join(tied, [*QUARTER_KEY, "_payload"], "left_semi").groupBy(*QUARTER_KEY)
            .agg(F.max_by("_payload", "structured_content").alias("_last")))
    chosen = (longest.join(last, QUARTER_KEY, "left").where("_equals = 1 OR _payload = _last")
              .join(payloads, QUARTER_KEY).select(*QUARTER_KEY, "versions", F.inline("blocks")))
    key = [*QUARTER_KEY, "block_idx", "speaker"]
    best = F.min(F.struct((-rules.zero_if_missing(F.col("finbert_confidence"))).alias("rank"),
                          F.col("finbert_sentiment").isNull().alias("missing"), "finbert_sentiment"))
    return chosen.join(labels.groupBy(*key).agg(best.alias("label")), key, "left").select(
        *key, "versions", "sentiment_vader", F.col("label").isNotNull().alias("labelled"),
        F.col("label.finbert_sentiment").alias("finbert_sentiment"))


def reconciled_calls(blocks: DataFrame) -> DataFrame:
    """One row per call of ``reconciled_blocks``; finbert_mean is null for a call without labels."""
    score = F.when(F.col("labelled"), rules.label_score(F.col("finbert_sentiment")))
    return blocks.groupBy(*QUARTER_KEY).agg(
        F.max("versions").alias("versions"), F.count(F.lit(1)).alias("blocks"),
        F.count_if("labelled").alias("labelled"), F.avg("sentiment_vader").alias("vader_mean"),
        F.avg(score).alias("finbert_mean"))


def resolve_speaker_roles(transcripts: DataFrame, firm_aliases) -> DataFrame:
    """One row per call and speaker label with its role and the source that revealed it.

    ``label``: the label itself names an operator, an executive title, an analyst or a research
    firm.  ``other_call``: an executive's label on any call of the company contains this one.
    ``introduction``: the operator of the call announces a question from this speaker.  Else the role
    is ``other`` and the source ``none``, as for blank labels and ``Unknown``.  Names match as whole
    words in any case.

    Only labels and the operators' introductions are shuffled, at most once each per call.
    """
    def named(speaker: str) -> str:
        s = f"lower({speaker})"
        return (f"CASE WHEN {contains_any(s, rules.OPERATOR_TERMS_V2)} THEN 'operator' "
                f"WHEN {contains_any(s, rules.MANAGEMENT_TERMS_V2)} THEN 'management' "
                f"WHEN {contains_any(s, ['analyst', *firm_aliases])} THEN 'analyst' END")

    turn = (f"named_struct('speaker', t.speaker, 'introduction', CASE WHEN ({named('t.speaker')}) = 'operator' "
            f"AND lower(t.raw_text) RLIKE {quote(INTRODUCTION)} THEN lower(t.raw_text) END)")
    calls = (explode_turns(transcripts, QUARTER_KEY, turn).groupBy(*QUARTER_KEY)
             .agg(F.collect_set("speaker").alias("speakers"), F.collect_set("introduction").alias("introductions"))
             .withColumn("executives", F.expr(f"transform(filter(speakers, s -> ({named('s')}) = 'management'), "
                                              "s -> lower(s))")))
    company = Window.partitionBy("symbol")
    labels = (calls.withColumn("executives", F.array_distinct(F.flatten(F.collect_set("executives").over(company))))
              .select(*QUARTER_KEY, "introductions", "executives", F.explode("speakers").alias("speaker"))
              .withColumn("named", F.expr(named("speaker")))
              .withColumn("name", F.lower(F.regexp_replace("speaker", r"(?U)^\s+|\s+$", ""))))
    # Quoted as a literal: lower-case names cannot hold the mark that ends the quotation.
    word = F.concat(F.lit(rf"(?<!{LETTER_OR_DIGIT})\Q"), "name", F.lit(rf"\E(?!{LETTER_OR_DIGIT})"))
    introduced = F.concat(F.lit(INTRODUCTION + SAME_SENTENCE), word)
    source = (F.when(F.col("named").isNotNull(), "label")
              .when(F.col("name").isin("", "unknown"), "none")
              .when(F.exists("executives", lambda label: F.regexp_like(label, word)), "other_call")
              .when(F.exists("introductions", lambda text: F.regexp_like(text, introduced)), "introduction")
              .otherwise("none"))
    role = (F.when(F.col("source") == "label", F.col("named")).when(F.col("source") == "other_call", "management")
            .when(F.col("source") == "introduction", "analyst").otherwise("other"))
    return labels.withColumn("source", source).select(*QUARTER_KEY, "speaker", role.alias("role"), "source")
