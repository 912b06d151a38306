"""Dictionary lookups on token arrays, inside the row and the same for every size.

A dictionary (stop words, lemmas, lexicon, classifier weights) is the vocabulary of a language or
a model, so it does not grow with the transcripts.  It is read once and travels with the plan as
an array of small maps, one for each remainder of the token's CRC-32: a lookup searches a few
entries however many there are, needs no shuffle and works on streams.
"""

import json
import zlib

from calltone.functions.sqltext import quote

ENTRIES_PER_MAP = 2


def lookup_sql(token: str, mapping: dict, value_type: str) -> str:
    """SQL: the value of ``token`` (SQL for a string) in ``mapping``, null where it has none."""
    size = max(1, len(mapping) // ENTRIES_PER_MAP)
    maps = [{} for _ in range(size)]
    for key in sorted(mapping):
        maps[zlib.crc32(key.encode()) % size][key] = mapping[key]
    # The planner evaluates from_json of a constant once.
    table = f"from_json({quote(json.dumps(maps))}, 'array<map<string,{value_type}>>')"
    return f"try_element_at({table}[CAST(crc32({token}) % {size} AS INT)], {token})"


def sum_values_sql(tokens: str, mapping: dict) -> str:
    """SQL: sum of ``mapping[t]`` over the tokens found in it; absent tokens add nothing."""
    zero = "CAST(0 AS DOUBLE)"
    return f"aggregate({tokens}, {zero}, (acc, t) -> acc + coalesce({lookup_sql('t', mapping, 'double')}, {zero}))"
