"""Fixed-size bitmaps that tell which rows surely have no partner.

A key is hashed to one of ``bits`` slots.  The bitmap of chosen slots is at most ``bits / 8``
bytes whatever the input size, so it can be broadcast.  A row whose slot is not set surely lacks
the property looked for; a set slot only means "perhaps", and callers settle it exactly.  More
rows than slots make the sieve coarser, never wrong.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # a bitmap of 2 MB


def slot(*key: Column, bits: int = BITS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(bits)) + 1


def _bitmap(slots: DataFrame) -> DataFrame:
    """One row per 32,768 slots; dealt by that number first, so no task builds the others' rows."""
    return (slots.select(F.bitmap_bucket_number("slot").alias("__part"),
                         F.bitmap_bit_position("slot").alias("__at"))
            .repartition("__part").groupBy("__part")
            .agg(F.bitmap_construct_agg("__at").alias("__bits")))


def repeated(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmap of the slots that at least two rows fall into; ``key`` comes from :func:`slot`."""
    return _bitmap(rows.groupBy(key.alias("slot")).agg(F.count("*").alias("n")).filter("n > 1"))


def present(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmap of the slots that any row falls into."""
    return _bitmap(rows.select(key.alias("slot")).distinct())


def marked(rows: DataFrame, key: Column, bitmap: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false where the key's slot is not in the bitmap."""
    at = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring(F.col("__bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.expr("shiftright(__byte, __shift) & 1")
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(key) == F.col("__part"), "left")
            .withColumns({"__byte": byte.cast("int"), "__shift": (at % 8).cast("int")})
            .withColumn(name, F.coalesce(bit == 1, F.lit(False)))
            .drop("__part", "__bits", "__byte", "__shift"))


def without_ids(rows: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``rows`` less those whose id is in ``dropped`` (one column of that name).

    Only rows that may be dropped are shuffled; the others pass straight through.
    """
    key = slot(F.col(id_col))
    flagged = marked(rows, key, present(dropped, key), "__perhaps")
    through = flagged.filter(~F.col("__perhaps")).drop("__perhaps")
    settled = (flagged.filter("__perhaps").drop("__perhaps")
               .join(dropped.select(F.col(id_col).alias("__gone")),
                     F.col(id_col) == F.col("__gone"), "left_anti"))
    return through.unionByName(settled)
