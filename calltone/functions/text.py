"""Text cleaning expressions.

A block's text is lowercased, disclaimer sentences are cut through the end
of their line, and the remaining words are the maximal runs of ``a-z``:
digits, accents, apostrophes and every other character separate words.
All of it runs as built-in expressions inside whole-stage code generation.
"""

from pyspark.sql import Column, functions as F

from calltone.functions.dictionary import lookup_sql
from calltone.functions.sqltext import quote

# Disclaimer phrases (regular expressions); each match is removed together
# with the rest of its line.
DISCLAIMER_PATTERNS = ("forward[- ]looking statements", "safe harbor")

# Regular expression for the rest of a line (a disclaimer is cut up to the next line feed).
REST_OF_LINE = r"[^\n]*"

# Shortest word kept by the cleaner.
MIN_WORD_CHARS = 3

# Characters Python's str.strip() treats as whitespace beyond Unicode
# White_Space: the four ASCII information separators.
BLANK_EXTRA = r"\x1c-\x1f"


def strip_boilerplate(text: Column, patterns=DISCLAIMER_PATTERNS) -> Column:
    """Lowercase ``text`` and replace each disclaimer through its line end by a space."""
    out = F.lower(text)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern + REST_OF_LINE, " ")
    return out


def normalize_text(text: Column) -> Column:
    """Replace every character other than ``a-z`` and whitespace by a space."""
    return F.regexp_replace(text, r"(?U)[^a-z\s" + BLANK_EXTRA + "]", " ")


def surface_words(text: Column, min_chars: int = MIN_WORD_CHARS) -> Column:
    """Maximal runs of ``a-z`` of at least ``min_chars`` letters, in order.

    Equal to splitting ``normalize_text(text)`` on whitespace and dropping
    shorter words, without materializing the normalized string.
    """
    return F.regexp_extract_all(text, F.lit("[a-z]{%d,}" % min_chars), 0)


def has_visible_char(text: Column) -> Column:
    """True when ``text`` has a character that is not whitespace."""
    return text.rlike(r"(?U)[^\s" + BLANK_EXTRA + "]")


# A whitespace-separated word, with whitespace as Python's str.split() sees it.
WORD_PATTERN = r"(?U)[^\s" + BLANK_EXTRA + "]+"


def cleaned_words_sql(raw_text: str, stop_words, lemmas: dict, patterns=DISCLAIMER_PATTERNS,
                      min_chars: int = MIN_WORD_CHARS) -> str:
    """SQL for the cleaned word array of ``raw_text``: no stop words, lemmas in place of forms."""
    out = f"lower({raw_text})"
    for pattern in patterns:
        out = f"regexp_replace({out}, {quote(pattern + REST_OF_LINE)}, ' ')"
    words = f"regexp_extract_all({out}, '[a-z]{{{int(min_chars)},}}', 0)"
    stops = lookup_sql("w", dict.fromkeys(stop_words, True), "boolean")
    lemma = lookup_sql("w", lemmas, "string")
    return f"transform(filter({words}, w -> {stops} IS NULL), w -> coalesce({lemma}, w))"


def split_clean_text(clean_text: Column) -> Column:
    """Tokens of a cleaned text, which holds words separated by single spaces."""
    return F.split(clean_text, " ")
