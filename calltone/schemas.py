"""Declared schemas and key columns of every table the jobs read or write."""

from pyspark.sql import types as T

# The call key: one earnings call.  year and quarter are fiscal, never derived
# from the call date.
CALL_KEY = ["symbol", "company_name", "year", "quarter", "date"]

# Key of a speaker block inside a call, as the classifier labels carry it.
BLOCK_KEY = CALL_KEY + ["block_idx", "speaker"]


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()

CALL_KEY_FIELDS = [("symbol", _S), ("company_name", _S), ("year", _I), ("quarter", _I), ("date", _TS)]

TRANSCRIPTS = _fields(
    [CALL_KEY_FIELDS[0], CALL_KEY_FIELDS[1], ("company_id", _L)]
    + CALL_KEY_FIELDS[2:]
    + [("content", _S), ("structured_content", _S)]
)
TRANSCRIPTS_REQUIRED = ["symbol", "company_name", "year", "quarter", "date", "structured_content"]

CLASSIFIER_LABELS = _fields(
    CALL_KEY_FIELDS
    + [("block_idx", _I), ("speaker", _S), ("finbert_sentiment", _S), ("finbert_confidence", _D)]
)
CLASSIFIER_LABELS_REQUIRED = [f.name for f in CLASSIFIER_LABELS.fields]

TURNS = _fields(CALL_KEY_FIELDS + [("block_idx", _I), ("speaker", _S), ("raw_text", _S)])

BLOCKS = _fields(
    CALL_KEY_FIELDS
    + [("block_idx", _I), ("speaker", _S), ("speaker_role", _S), ("clean_text", _S), ("block_length", _I)]
)

LEXICON_SCORED = _fields([(f.name, f.dataType) for f in BLOCKS.fields] + [("sentiment_vader", _D)])

CLASSIFIED = _fields(
    [(f.name, f.dataType) for f in BLOCKS.fields] + [("finbert_sentiment", _S), ("finbert_confidence", _D)]
)

SCORED = _fields(
    [(f.name, f.dataType) for f in LEXICON_SCORED.fields]
    + [("finbert_sentiment", _S), ("finbert_confidence", _D)]
)

MEASURES = [
    ("avg_block_len", _D), ("vader_mean", _D), ("vader_median", _D), ("finbert_mean", _D),
    ("finbert_pos", _D), ("finbert_neg", _D), ("finbert_neu", _D), ("finbert_avg_conf", _D),
]

ROLE_METRICS_V1 = _fields(CALL_KEY_FIELDS + [("speaker_role", _S), ("blocks", _L)] + MEASURES)
ROLE_SECTION_METRICS_V2 = _fields(
    CALL_KEY_FIELDS + [("speaker_role_v2", _S), ("section", _S), ("blocks", _L)] + MEASURES
)

_CALL_MEASURES = [m for m in MEASURES if m[0] != "vader_median"]
CALL_METRICS_V1 = _fields(
    CALL_KEY_FIELDS + [("total_blocks", _L)] + _CALL_MEASURES
    + [("vader_gap_mgmt_minus_analyst", _D), ("finbert_gap_mgmt_minus_analyst", _D)]
)
CALL_METRICS_V2 = _fields(
    CALL_KEY_FIELDS + [("total_blocks", _L)] + _CALL_MEASURES
    + [("vader_gap_mgmt_minus_analyst_v2", _D), ("finbert_gap_mgmt_minus_analyst_v2", _D)]
)


def column_names(schema):
    return [f.name for f in schema.fields]
