"""Speaker-role, section and label rules.

Every vocabulary is matched as a plain lowercase substring, so 'Cook'
contains 'coo' and 'Ltd' contains 'td'.  Callers may pass their own lists.
The ``*_sql`` builders return Spark SQL text over input expressions, so a
rule can also run inside a higher-order function.
"""

from pyspark.sql import Column, functions as F

from calltone.functions.sqltext import contains_any as _contains_sql, quote
from calltone.functions.text import WORD_PATTERN

# First-version role keywords.
OPERATOR_TERMS_V1 = ("operator", "moderator", "coordinator")
MANAGEMENT_TERMS_V1 = ("ceo", "cfo", "coo", "cto", "chief", "president", "vice president",
                       "chair", "chairman", "vp", "svp", "evp")
ANALYST_TERMS_V1 = ("analyst", "bank", "barclays", "capital", "citi", "goldman", "jp morgan",
                    "morgan", "research", "securities", "ubs")

# Second-version role keywords and the research firms that mark an analyst.
OPERATOR_TERMS_V2 = ("operator", "moderator", "coordinator", "conference call")
MANAGEMENT_TERMS_V2 = ("ceo", "cfo", "coo", "cto", "chief", "president", "chairman", "chair",
                       "vice president", "vp", "svp", "evp", "head of", "general manager", "gm")
FIRM_TERMS = ("goldman", "morgan", "j.p.", "jp morgan", "barclays", "citi", "citigroup", "ubs",
              "wells fargo", "bofa", "bank of america", "deutsche", "credit suisse", "jefferies",
              "raymond james", "piper sandler", "canaccord", "rbc", "td", "scotiabank", "bmo", "jpm",
              "hsbc", "societe generale", "sg", "evercore", "baird", "stifel", "keybanc", "cowen",
              "guggenheim")

# Question cues that mark a Q&A block.
QA_CUES = ("question", "my first question", "my next question", "two questions",
           "can you talk about", "can you discuss", "could you elaborate", "what is the outlook",
           "thank you for taking", "i have a question")

# A block with a question cue counts as an analyst's only above this many words.
ANALYST_CUE_MIN_WORDS = 20

ROLES = ("operator", "management", "analyst", "other")
SECTIONS = ("Q&A", "Prepared Remarks")
LABELS = ("positive", "negative", "neutral")


def role_v1_sql(speaker: str, operator_terms=OPERATOR_TERMS_V1, management_terms=MANAGEMENT_TERMS_V1,
                analyst_terms=ANALYST_TERMS_V1) -> str:
    s = f"lower(coalesce({speaker}, ''))"
    return (f"CASE WHEN {_contains_sql(s, operator_terms)} THEN 'operator' "
            f"WHEN {_contains_sql(s, management_terms)} THEN 'management' "
            f"WHEN {_contains_sql(s, analyst_terms)} THEN 'analyst' ELSE 'other' END")


def role_v1(speaker: str = "speaker", **terms) -> Column:
    """First-version role of the speaker column named ``speaker``."""
    return F.expr(role_v1_sql(f"`{speaker}`", **terms))


def _word_count_sql(text: str) -> str:
    return f"regexp_count({text}, {quote(WORD_PATTERN)})"


def role_v2_sql(speaker: str, clean_text: str, operator_terms=OPERATOR_TERMS_V2,
                management_terms=MANAGEMENT_TERMS_V2, firm_terms=FIRM_TERMS, cues=QA_CUES,
                min_words: int = ANALYST_CUE_MIN_WORDS) -> str:
    s = f"lower(coalesce({speaker}, ''))"
    t = f"coalesce({clean_text}, '')"
    return (f"CASE WHEN {_contains_sql(s, operator_terms)} THEN 'operator' "
            f"WHEN {_contains_sql(s, management_terms)} THEN 'management' "
            f"WHEN {_contains_sql(s, firm_terms)} THEN 'analyst' "
            f"WHEN {_contains_sql(t, cues)} AND {_word_count_sql(t)} > {int(min_words)} THEN 'analyst' "
            f"ELSE 'other' END")


def role_v2(speaker: str = "speaker", clean_text: str = "clean_text", **terms) -> Column:
    """Second-version role from the named speaker and cleaned-text columns."""
    return F.expr(role_v2_sql(f"`{speaker}`", f"`{clean_text}`", **terms))


def section_sql(clean_text: str, cues=QA_CUES) -> str:
    text = f"coalesce({clean_text}, '')"
    return f"CASE WHEN {_contains_sql(text, cues)} THEN 'Q&A' ELSE 'Prepared Remarks' END"


def section(clean_text: str = "clean_text", cues=QA_CUES) -> Column:
    return F.expr(section_sql(f"`{clean_text}`", cues))


def label_score(label: Column) -> Column:
    """1 for exactly 'positive', -1 for exactly 'negative', else 0 (null too)."""
    return (F.when(label == "positive", 1).when(label == "negative", -1).otherwise(0)).cast("int")


def zero_if_missing(value: Column) -> Column:
    """Null or NaN become 0.0, the way the metric jobs read scores."""
    return F.coalesce(F.nanvl(value.cast("double"), F.lit(None).cast("double")), F.lit(0.0))
