"""Hard negatives for contrastive training, found by angular triangle filtering.

For an anchor and one of its positives, hard negatives are the rows of other labels that score
high, but clearly below the positive.  Every vector stores its angles to a few reference
directions.  By the triangle inequality the angle between two vectors lies between the difference
and the sum of their angles to any reference.  The cosines of that interval, multiplied by the
norms and rounded outwards, bound the score.  Rows are searched in windows of similar angles, and
only windows whose bounds overlap the scores in demand are scored, in whole numbers.

All anchors meet all rows, in blocks, so results are exact; the references only decide how many
windows can be passed over.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import stored

ship_by_value(__name__)

SCALE = 256
REFERENCES = 8
REFERENCE_SAMPLE = 1000  # rows fetched to choose the reference directions; results don't depend on them
ANCHORS_PER_BLOCK = 4096
ROWS_PER_CELL = 500_000
LEAST_ROWS_PER_CELL = 10_000
ROWS_PER_WINDOW = 512
SLACK = 1e-5             # radians; angles are stored in single precision
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")


# ------------------------------------------------------------------ angles

def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; null vectors stay as they are."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > 0)


def spread_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to ``count`` of the vectors' directions, each far from those before it."""
    directions = unit(vectors)
    chosen = directions[:1]
    while 0 < len(chosen) < min(count, len(directions)):
        chosen = np.vstack([chosen, directions[(directions @ chosen.T).max(1).argmin()]])
    return chosen


def score_bounds(angles: np.ndarray, norms: np.ndarray, window_angles: np.ndarray,
                 window_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lowest, highest) score that each vector can have with any vector of a window.

    Angles have a row per vector and a column per reference direction.
    """
    least, most = window_angles.min(0), window_angles.max(0)
    small, large = window_norms.min(), window_norms.max()
    apart = np.maximum(angles - most, least - angles).max(1)
    together = np.minimum(angles + most, 2 * np.pi - angles - least).min(1)
    highest = np.cos(np.clip(apart - SLACK, 0, np.pi))
    lowest = np.cos(np.clip(together + SLACK, 0, np.pi))
    margin = 1 + 1e-9 * norms * large
    return (lowest * np.where(lowest > 0, small, large) * norms - margin,
            highest * np.where(highest > 0, large, small) * norms + margin)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scores in whole numbers; doubles compute them where they are exact."""
    largest = np.abs(a.astype(float)).max(initial=1) * np.abs(b.astype(float)).max(initial=1)
    if largest * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


# ------------------------------------------------------------------ search

def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


class _Rows:
    """Vectors with their ids, labels and angles, and for anchors the scores in demand."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids, self.labels = (batch.column(name).to_numpy() for name in ("id", "label"))
        self.vectors = _matrix(batch.column("vector"), width)
        self.angles = np.stack(batch.column("angles").to_numpy(zero_copy_only=False)).astype(float)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.demand = batch.column("demand")

    def bounds(self, slots: int) -> tuple[np.ndarray, np.ndarray]:
        pairs = self.demand.flatten().to_numpy().reshape(-1, slots, 2)
        return pairs[:, :, 0], pairs[:, :, 1]


class _Best:
    """The k first rows of every slot by falling score, then rising id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)  # slot, score, id
        self.floor = np.full(slots, LEAST)      # lower scores can't enter a full slot

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.hstack([self.rows, np.vstack([slots, scores, ids])])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.floor[last[0]] = last[1]


def _search_window(anchors: _Rows, rows: _Rows, window: slice, best: _Best, slots: int, same_label: bool) -> None:
    lows, highs = anchors.bounds(slots)
    lows = np.maximum(lows, best.floor.reshape(-1, slots))
    lowest, highest = score_bounds(anchors.angles, anchors.norms, rows.angles[window], rows.norms[window])
    near = np.flatnonzero(((highest[:, None] >= lows) & (lowest[:, None] <= highs) & (lows <= highs)).any(1))
    scores = inner_products(anchors.vectors[near], rows.vectors[window])
    fits = (anchors.labels[near, None] == rows.labels[window]) == same_label
    fits &= anchors.ids[near, None] != rows.ids[window]
    for slot in range(slots):
        a, r = np.nonzero(fits & (scores >= lows[near, slot, None]) & (scores <= highs[near, slot, None]))
        if len(a):
            best.add(near[a] * slots + slot, scores[a, r], rows.ids[window][r])


def _search(anchors: DataFrame, rows: DataFrame, slots: int, k: int, same_label: bool, blocks: int, cells: int,
            width: int) -> DataFrame:
    """(anchor_id, slot, score, id): the k best rows of every slot in each cell.

    A cell is a block of anchors with a share of the rows.  ``demand`` of an anchor holds the
    lowest and highest score of each slot.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, block, best = None, [], None, None

        def found() -> pa.RecordBatch:
            slot, score, row = best.rows
            return pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (block.ids[slot // slots], slot % slots, score, row)],
                names=["anchor_id", "slot", "score", "id"])

        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                             for name in ("block", "cell", "is_row")])
            starts = np.flatnonzero((np.diff(keys, axis=1, prepend=-1) != 0).any(0))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part, (block_no, cell, is_row) = batch.slice(start, end - start), keys[:, start]
                if (block_no, cell) != at:
                    if best:
                        yield found()
                    at, waiting, block, best = (block_no, cell), [], None, None
                if not is_row:
                    waiting.append(part)
                    continue
                if not waiting:
                    continue
                if best is None:
                    block = _Rows(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], width)
                    best = _Best(len(block.ids) * slots, k)
                share = _Rows(part, width)
                for first in range(0, len(share.ids), ROWS_PER_WINDOW):
                    _search_window(block, share, slice(first, first + ROWS_PER_WINDOW), best, slots, same_label)
        if best:
            yield found()

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    fields = ["id", "label", "vector", "angles", "demand"]
    everyone = (anchors.select(*fields, dealt(blocks, 1).alias("block"), numbers(cells).alias("cell"), F.lit(0).alias("is_row"))
                .unionByName(rows.withColumn("demand", F.array().cast("array<bigint>"))
                             .select(*fields, numbers(blocks).alias("block"), dealt(cells, 2).alias("cell"),
                                     F.lit(1).alias("is_row"))))
    nearest = F.array_min("angles")
    return (everyone.repartition(max(blocks * cells, 1), "block", "cell")
            .sortWithinPartitions("block", "cell", "is_row", F.array_position("angles", nearest), nearest)
            .mapInArrow(run, "anchor_id bigint, slot bigint, score bigint, id bigint"))


def _first(found: DataFrame, k: int, *slot: str) -> DataFrame:
    """The k first rows of every slot; Spark drops most others before the shuffle."""
    order = Window.partitionBy(*slot).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = SCALE, anchors_per_block: int = ANCHORS_PER_BLOCK,
                   rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the components ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best other rows of the same label.  The negatives of a positive are the best
    rows of other labels that score from ``least_percent`` to ``most_percent`` of its own score.
    Ties go to the smaller id.  A positive without such rows is not returned.

    ``is_anchor`` is an expression over the columns of ``vectors``; ids and labels are whole
    numbers.  Rows take no part if their id, label, vector or any component is null, or a component
    is not finite.  Of rows with the same id, the one with the smallest label, then vector, counts.
    Shorter vectors count as filled up with zeros.  Scores must fit 64 bits.  Other columns are
    ignored; no rows give no rows.
    """
    spark = vectors.sparkSession
    doubles = F.col(vector_col).cast("array<double>")
    unusable = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    numbers = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
               .filter(~unusable)
               .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.transform(doubles, lambda x: F.floor(scale * x)).alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("anchor")))

    sample = [r.vector for r in numbers.select("vector").limit(REFERENCE_SAMPLE).collect()]
    sample_width = max(map(len, sample), default=0)
    references = spread_directions(_matrix(pa.array(sample, pa.list_(pa.int64())), sample_width).astype(float))

    @F.pandas_udf("array<float>")
    def angles_of(column: pd.Series) -> pd.Series:
        lists = pa.array(column, pa.list_(pa.int64()))
        rows = _matrix(lists, max(sample_width, *map(len, column)))
        cosines = unit(rows.astype(float))[:, :sample_width] @ references.T
        return pd.Series(list(np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)))

    rows = stored(numbers.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                  .select("id", "row.*").withColumn("angles", angles_of("vector")), "vectors")
    width, row_count, anchor_count = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    if not anchor_count:
        return spark.createDataFrame([], RESULT)
    blocks = -(-anchor_count // anchors_per_block)
    # As many cells as there are tasks, but each cell returns its own best rows, so none should be small.
    tasks = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)
    cells = max(-(-row_count // rows_per_cell), min(tasks, -(-row_count // LEAST_ROWS_PER_CELL)))
    grid = {"blocks": blocks, "cells": cells, "width": width}

    anchors = rows.filter("anchor").drop("anchor")
    any_score = F.array(F.lit(int(LEAST)), F.lit(int(MOST)))
    best = _search(anchors.withColumn("demand", any_score), rows, 1, positives, True, **grid)
    chosen = stored(_first(best, positives, "anchor_id"), "positives")

    # In whole numbers: least_percent * positive <= 100 * negative <= most_percent * positive.
    low = F.expr(f"-((-score * {least_percent} - pmod(-score * {least_percent}, 100)) div 100)")
    high = F.expr(f"(score * {most_percent} - pmod(score * {most_percent}, 100)) div 100")
    no_score = F.array(F.lit(1).cast("long"), F.lit(0).cast("long"))
    of_slot = lambda slot: F.coalesce(F.max(F.when(F.col("rank") == slot + 1, F.array(low, high))), no_score)
    demand = (chosen.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.flatten(F.array(*map(of_slot, range(positives)))).alias("demand")))
    found = _search(anchors.join(demand, "id"), rows, positives, negatives, False, **grid)
    positive = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"),
                             F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (_first(found, negatives, "anchor_id", "slot").join(positive, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
