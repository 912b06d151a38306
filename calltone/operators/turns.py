"""Flatten serialized speaker turns into one row per usable turn.

``structured_content`` holds a list of turn objects, bare or under one of
the wrapper keys, serialized as JSON or as a Python literal.  JSON payloads
are parsed on the JVM into a Variant.  Only payloads the JSON parser
rejects (Python literals, and JSON the Variant builder refuses) are sent,
Arrow-batched, to a small Python helper that turns their list items into
JSON.  One set of built-in expressions then picks the turns.

Rules:

* the payload is parsed as JSON, else as a Python literal; null, empty or
  unparsable gives no turns;
* a list is used as is; for an object, the value of the first of
  ``segments``, ``blocks``, ``content``, ``dialogue`` that is a list (even
  an empty one); anything else gives no turns;
* each list item that is an object is a turn candidate; ``block_idx`` is
  its position in the list, counting skipped items;
* speaker is the first of ``speaker``, ``name`` that is a non-empty
  string, else ``Unknown``;
* the raw text is ``text`` unless that is falsy in Python's sense (null,
  empty string, zero, false, empty list or object), then ``content``; the
  turn is kept only when that is a string with a non-whitespace character.
"""

import ast
import contextlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from calltone.functions.shipping import ship_by_value
from calltone.schemas import CALL_KEY

ship_by_value(__name__)

WRAPPER_KEYS = ("segments", "blocks", "content", "dialogue")
UNKNOWN_SPEAKER = "Unknown"

TURN = T.StructType([
    T.StructField("block_idx", T.IntegerType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("raw_text", T.StringType()),
])
PARSED = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("turns", T.ArrayType(TURN)),
])

# Why a payload yields no turn.
REASON_NULL = "null"
REASON_UNPARSABLE = "unparsable"
REASON_NO_LIST = "no_list"
REASON_NO_TURNS = "no_turns"
REASON_OK = "ok"


# ---------------------------------------------------------------- Python side

ITEMS = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _as_json_value(value):
    """``value`` with everything but text, lists, objects and null reduced to its truth value.

    The turn rules only ask whether such values are empty.  Tuples are not lists to them.
    """
    if isinstance(value, dict):
        return {key: _as_json_value(v) for key, v in value.items() if isinstance(key, str)}
    if isinstance(value, list):
        return [_as_json_value(v) for v in value]
    return value if value is None or isinstance(value, str) else bool(value)


def literal_items(payload: str):
    """(readable, items): the payload's list of turns, each item as JSON for the JVM rules."""
    for read in (json.loads, ast.literal_eval):
        with contextlib.suppress(Exception):
            value = read(payload)
            break
    else:
        return False, None
    places = [value, *map(value.get, WRAPPER_KEYS)] if isinstance(value, dict) else [value]
    lists = [place for place in places if isinstance(place, list)]
    return True, [json.dumps(_as_json_value(item)) for item in lists[0]] if lists else None


ITEMS_ARROW = pa.struct([("readable", pa.bool_()), ("items", pa.list_(pa.string()))])

# Payloads parsed before their items are handed back.  One is a whole transcript and a batch may hold
# thousands, so text, items and result of a whole batch are never in memory together.
PAYLOADS_AT_ONCE = 50


@F.arrow_udf(ITEMS)
def _literal_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for payloads in batches:
        for start in range(0, len(payloads), PAYLOADS_AT_ONCE):
            texts = payloads.slice(start, PAYLOADS_AT_ONCE).to_pylist()
            yield pa.array([(None, None) if text is None else literal_items(text) for text in texts], ITEMS_ARROW)


# ------------------------------------------------------------------- JVM side

def _string_or_null(v: str) -> str:
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"


def _truthy(v: str, as_string: str) -> str:
    """Python truthiness of a Variant value whose string form is ``as_string``."""
    return (
        f"CASE WHEN {as_string} IS NOT NULL THEN {as_string} <> '' "
        f"WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
        f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' "
        f"THEN array_size(variant_get({v}, '$', 'array<variant>')) > 0 "
        f"WHEN schema_of_variant({v}) LIKE 'OBJECT%' THEN schema_of_variant({v}) <> 'OBJECT<>' "
        f"ELSE coalesce(try_variant_get({v}, '$', 'double') <> 0, true) END"
    )


def _item_fields(x: str, i: str) -> str:
    """Each field of a list item extracted once: position, speaker, name, text, content."""
    def field(name):
        return f"try_variant_get({x}, '$.{name}', 'variant')"

    return (f"named_struct('i', {i}, 'speaker', {_string_or_null(field('speaker'))}, "
            f"'name', {_string_or_null(field('name'))}, 'text', {field('text')}, "
            f"'content', {_string_or_null(field('content'))})")


def _with_text_string(f: str) -> str:
    return (f"named_struct('i', {f}.i, 'speaker', {f}.speaker, 'name', {f}.name, 'text', {f}.text, "
            f"'text_s', {_string_or_null(f + '.text')}, 'content', {f}.content)")


def _turn_struct(f: str) -> str:
    speaker = f"coalesce(nullif({f}.speaker, ''), nullif({f}.name, ''), '{UNKNOWN_SPEAKER}')"
    raw = f"CASE WHEN {_truthy(f + '.text', f + '.text_s')} THEN {f}.text_s ELSE {f}.content END"
    return f"named_struct('block_idx', {f}.i, 'speaker', {speaker}, 'raw_text', {raw})"


def _turn_list(v: str) -> str:
    """The payload's list; ``v`` holds the payload as first element of an array."""
    paths = ["'$[0]'"] + [f"'$[0].{k}'" for k in WRAPPER_KEYS]
    return "coalesce(" + ", ".join(f"try_variant_get({v}, {p}, 'array<variant>')" for p in paths) + ")"


_VISIBLE = r"(?U)[^\\s\\x1c-\\x1f]"


def _jvm_turns(items: str) -> str:
    fields = f"transform({items}, (x, i) -> {_item_fields('x', 'i')})"
    strings = f"transform({fields}, f -> {_with_text_string('f')})"
    structs = f"transform({strings}, g -> {_turn_struct('g')})"
    return f"filter({structs}, t -> t.raw_text RLIKE '{_VISIBLE}')"


def parse_payloads(df: DataFrame, payload_col: str = "structured_content", out_col: str = "parsed") -> DataFrame:
    """Add ``out_col``: struct(reason, turns) for every row.

    ``reason`` is ok, null, unparsable, no_list or no_turns.
    """
    payload = F.col(payload_col)
    # The JSON parser stops after the first value.  With a closing element behind the payload, it
    # also has to accept whatever follows that value.
    closed = f"try_parse_json(concat('[', `{payload_col}`, ',\"end\"]'))"
    staged = (df.withColumn("_closed", F.expr(closed))
              .withColumn("_payload_v", F.expr("CASE WHEN try_variant_get(_closed, '$[1]', 'string') = 'end' "
                                               "AND try_variant_get(_closed, '$[2]', 'variant') IS NULL "
                                               "THEN _closed END")))
    literal = _literal_items(F.when(F.col("_payload_v").isNull() & payload.isNotNull(), payload))
    staged = staged.withColumn("_literal", literal).withColumn("_items", F.expr(
        f"coalesce({_turn_list('_payload_v')}, transform(_literal.items, x -> try_parse_json(x)))"))
    turns = F.expr(_jvm_turns("_items"))
    reason = (F.when(payload.isNull(), REASON_NULL)
              .when(F.col("_payload_v").isNull() & ~F.col("_literal.readable"), REASON_UNPARSABLE)
              .when(F.col("_items").isNull(), REASON_NO_LIST)
              .when(F.size(turns) == 0, REASON_NO_TURNS)
              .otherwise(REASON_OK))
    return (staged.withColumn(out_col, F.struct(reason.alias("reason"), turns.alias("turns")))
            .drop("_closed", "_payload_v", "_literal", "_items"))


def explode_turns(transcripts: DataFrame, keep=CALL_KEY, turn: str = None) -> DataFrame:
    """One row per usable turn: the ``keep`` columns and the fields of ``turn``.

    ``turn`` is SQL over the lambda variable ``t``, a turn struct
    (block_idx, speaker, raw_text), giving the struct to emit; it runs
    inside the generator, so filters on its output are not
    pushed below the explode and nothing is computed twice.  The outer
    explode also keeps the planner from re-evaluating the payload parse in
    an inferred pre-filter.
    """
    parsed = parse_payloads(transcripts.select(*keep, "structured_content"))
    turns = F.col("parsed.turns")
    if turn is not None:
        turns = F.expr(f"transform(parsed.turns, t -> {turn})")
    return (parsed.select(*keep, F.explode_outer(turns).alias("_turn"))
            .where(F.col("_turn").isNotNull())
            .select(*keep, "_turn.*"))


def extract_turns(transcripts: DataFrame, keep=CALL_KEY) -> DataFrame:
    """One row per usable turn: ``keep`` columns, block_idx, speaker, raw_text.

    A repeated transcript row gives repeated turns.  Only the columns in
    ``keep`` and the payload are read, so the scan prunes the rest.
    """
    return explode_turns(transcripts, keep)


def quarantine_bad_payloads(transcripts: DataFrame) -> DataFrame:
    """Transcript rows whose payload yields no turn, with the reason."""
    keep = CALL_KEY + ["company_id"]
    parsed = parse_payloads(transcripts.select(*keep, "structured_content"))
    return (parsed.where(F.col("parsed.reason") != REASON_OK)
            .select(*keep, F.col("parsed.reason").alias("reason")))

