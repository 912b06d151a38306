"""Building Spark SQL expression text from Python values.

Large rule sets (keyword lists, dictionaries) are written as one SQL
expression and handed to ``F.expr`` in a single call, instead of being
assembled node by node from the driver.
"""


def quote(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any(expr: str, terms) -> str:
    if not terms:
        return "false"
    return "(" + " OR ".join(f"contains({expr}, {quote(t)})" for t in terms) + ")"
