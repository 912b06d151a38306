"""License scans: ordered signature rules over every text.

A text is normalised once; a signature is only searched in texts that hold its keyword.  Where
detections overlap, the one whose rule has the higher priority stays.  Of detections with the same
priority, one that lies inside another is dropped, so "apache license 2 0" is not also reported as
"apache license".  Plain phrases can be counted beside the rules; nothing suppresses them.
"""

import bisect
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.license_rules import CLAUSES, IDENTIFIERS, MENTIONS, NAMES
from calltone.llm.storage import read_table

ship_by_value(__name__)

MENTION, NAME, CLAUSE, TAG = 1, 2, 3, 4
CONFIDENCE = {MENTION: 0.6, NAME: 0.8, CLAUSE: 0.9, TAG: 0.99}

#: Phrases that are counted wherever their words stand together, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

DETECTIONS = "array<struct<label:string,first_word:bigint,last_word:bigint,priority:int>>"

# Bytes of a text in UTF-8: A-Z become a-z, ASCII letters, digits and all other characters stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Rule(NamedTuple):
    label: str
    keyword: re.Pattern | bytes
    signature: re.Pattern
    priority: int


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str


def _words(pattern: str) -> re.Pattern:
    """``pattern`` for whole words of normalised text."""
    return re.compile(f"(?<![^ ])(?:{pattern.replace('~', '(?:version |v ?)?')})(?![^ ])".encode())


def signature(label: str, keyword: str, pattern: str, priority: int) -> Rule:
    plain = re.fullmatch(r"[^?\\()|]+", keyword)
    return Rule(label, keyword.encode() if plain else re.compile(keyword.encode()), _words(pattern), priority)


def license_signatures() -> list[Rule]:
    """All rules for licenses; tags and addresses follow from the identifiers."""
    rules = []
    for priority, lines in ((CLAUSE, CLAUSES), (NAME, NAMES), (MENTION, MENTIONS)):
        for line in lines.strip().splitlines():
            label, keyword, pattern = line.split(" | ", 2)
            rules.append(signature(label, keyword, pattern, priority))
    for name in IDENTIFIERS:
        label, words = name.lower(), normalised(name).decode()
        rules.append(signature(label, "spdx", f"spdx license identifier {words}( only| or later)?", TAG))
        rules.append(signature(label, " org licenses ", f"(opensource|spdx) org licenses {words}( html| txt)?", TAG))
    return rules


def normalised(text: str | None) -> bytes:
    """The words of a text, in UTF-8 and lower case, with single spaces between them."""
    return re.sub(b"  +", b" ", (text or "").encode().translate(_PLAIN)).strip(b" ")


def resolved(found: list[Detection]) -> list[Detection]:
    """What remains of overlapping detections; of equal ones, the first label in alphabetical order."""
    by_priority = defaultdict(list)
    for detection in found:
        by_priority[detection.priority].append(detection)
    kept, taken = [], []  # taken: merged intervals of higher priorities, in order
    for priority in sorted(by_priority, reverse=True):
        reach, level = -1, []
        for d in sorted(by_priority[priority], key=lambda d: (d.start, -d.end, d.label)):
            at = bisect.bisect_left(taken, d.end, key=lambda interval: interval[0])
            if d.end > reach and not (at and taken[at - 1][1] > d.start):
                level.append(d)
                reach = d.end
        kept += level
        merged = []
        for start, end in sorted(taken + [(d.start, d.end) for d in level]):
            if merged and start < merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        taken = merged
    return sorted(kept)


def _detections(text: bytes, rules: list[Rule]) -> list[Detection]:
    present = {}
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = (rule.keyword in text if isinstance(rule.keyword, bytes)
                                     else bool(rule.keyword.search(text)))
    return [Detection(*match.span(), rule.priority, rule.label)
            for rule in rules if present[rule.keyword] for match in rule.signature.finditer(text)]


def _in_words(text: bytes, found: list[Detection]) -> list[tuple]:
    """(label, first word, last word, priority) of detections in order of their starts."""
    rows, word, at = [], 0, 0
    for d in found:
        word += text.count(b" ", at, d.start)
        at = d.start
        rows.append((d.label, word, word + text.count(b" ", d.start, d.end), d.priority))
    return rows


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Adds ``n_words``, ``licenses`` and ``phrases`` to ``docs``; columns of these names are replaced.

    ``licenses`` lists the detections that remain, and ``phrases`` all places of the given phrases:
    each with its label, first and last word, counted from 0, and the rule's priority.  Words are
    runs of ASCII letters, digits and characters outside ASCII.  A null text counts as empty and
    has no words.
    """
    chosen = PHRASES if phrases is None else phrases
    plain = [(phrase, label) for phrase, label in chosen.items()]

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = license_signatures()
        counted = [signature(label, phrase, re.escape(phrase), MENTION) for phrase, label in plain]
        for batch in texts:
            rows = []
            for text in map(normalised, batch):
                rows.append((text.count(b" ") + bool(text), _in_words(text, resolved(_detections(text, rules))),
                             _in_words(text, sorted(_detections(text, counted)))))
            yield pd.DataFrame(rows, columns=["n_words", "licenses", "phrases"])

    scan = F.pandas_udf(run, f"n_words bigint, licenses {DETECTIONS}, phrases {DETECTIONS}")
    names = ("n_words", "licenses", "phrases")
    return (docs.withColumn("__scan", scan(F.col(text_col)))
            .select(*(c for c in docs.columns if c not in names), *(f"__scan.{name}" for name in names)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, and how sure the surest detection is."""
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    confidence = F.element_at(F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair)),
                              F.array_max("licenses.priority"))
    return (scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min("phrases.first_word").alias("first_word"),
                    F.array_max("phrases.first_word").alias("last_word"),
                    labels(F.col("phrases.label")).alias("base_labels"),
                    labels(F.concat("phrases.label", "licenses.label")).alias("labels"),
                    F.coalesce(confidence, F.lit(0.0)).alias("score"), "licenses"))


DOCUMENT_PHRASES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
places AS (
    SELECT doc_id, label, i - 1 AS place
    FROM (SELECT doc_id, w, unnest(range(1, len(w) + 1)) AS i FROM words) JOIN phrases
      ON w[i:i + len(phrase) - 1] = phrase)
SELECT doc_id, len(any_value(w)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
