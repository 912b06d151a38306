"""Packs tokenised documents into fixed-length training sequences, with certified bin counts.

Pieces are dealt into partitions, and each is packed best-fit decreasing.  Dual feasible functions
give a lower bound on the number of sequences a partition needs.  Where the packing meets it, the
partition is finished: no packing of its pieces is better.  The others pool their pieces, are
dealt anew and packed again, as long as that saves sequences.
"""

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table, stored
from calltone.llm.tokens import Encoder, shared_ranks, tokenizer_file

ship_by_value(__name__)

CAPACITY = 1024
END_ID = 2
PIECES_PER_PARTITION = 25_000
TEXTS_PER_STEP = 500


def cut(length: int, capacity: int) -> list[int]:
    """Start of each piece of a document; only the first piece may be shorter than the rest."""
    first = length % capacity or capacity
    return [0, *range(first, length, capacity)] if length > capacity else [0]


def token_pieces(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids_crc32 and, if wanted, ids.

    A null text counts as empty; such a document is its end token alone.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(ranks)
        columns = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        for batch in batches:
            for first in range(0, len(batch), TEXTS_PER_STEP):
                rows, step = [], batch.iloc[first:first + TEXTS_PER_STEP]
                for doc, text in zip(step[id_col], step[text_col]):
                    ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(starts := cut(len(ids), capacity)):
                        part = ids[start:starts[piece + 1] if piece + 1 < len(starts) else len(ids)]
                        rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()),
                                     *([part.astype(np.int32)] if with_ids else [])))
                yield pd.DataFrame(rows, columns=columns)

    schema = (f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
              + ", ids array<int>" * with_ids)
    return docs.select(id_col, text_col).mapInPandas(run, schema)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that any packing needs, as the best of several dual feasible functions.

    Such a function maps lengths so that whatever fits one sequence still sums to at most the
    capacity; the mapped total is then a lower bound.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = -(-int((size * count).sum()) // capacity)
    for least in size[size <= capacity // 2]:  # long pieces count as full, those below as nothing
        mapped = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int((mapped * count).sum()) // capacity))
    for k in range(1, 33):  # rounds to multiples of capacity / k, kept whole by scaling with k
        whole = size * (k + 1) % capacity == 0
        mapped = np.where(whole, size * k, size * (k + 1) // capacity * capacity)
        best = max(best, -(-int((mapped * count).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence of each piece, its offset there, number of sequences)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room = defaultdict(list)  # free tokens -> sequences
    rooms, used = 0, 0             # bit k of rooms is set while a sequence has k free tokens
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        sequence[i], offset[i] = target, capacity - room
        if left := room - need:
            with_room[left].append(target)
            rooms |= 1 << left
    return sequence, offset, used


def _packed(pieces: DataFrame, partitions: int, round_no: int, capacity: int) -> DataFrame:
    """Deals ``pieces`` into partitions and packs each; adds its bin count and lower bound."""
    placed = {"sequence_id": "bigint", "offset": "bigint", "bins": "bigint", "bound": "bigint"}
    pieces = pieces.drop(*placed)

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        first = (round_no << 56) + (int(key[0]) << 32)
        return group.drop(columns="__part").assign(sequence_id=first + sequence, offset=offset, bins=used,
                                                   bound=lower_bound(lengths, capacity))

    part = F.pmod(F.xxhash64(*pieces.columns[:2], F.lit(round_no)), F.lit(partitions))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
                       + [f"{name} {kind}" for name, kind in placed.items()])
    return pieces.withColumn("__part", part).groupBy("__part").applyInPandas(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY,
         pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (id, piece, ..., length).

    ``bins`` and ``bound`` tell the size of the partition a piece was packed in and the least
    possible; they are equal where the packing is certified.  Lengths are 1 to ``capacity``.  No
    pieces give no rows.
    """
    def partitions(rows: DataFrame) -> int:
        return max(1, -(-rows.count() // pieces_per_partition))

    def sequences(rows: DataFrame) -> int:
        return rows.agg(F.countDistinct("sequence_id")).first()[0]

    done = None
    best = stored(_packed(pieces, partitions(pieces), 0, capacity), "packing")
    for round_no in itertools.count(1):
        certified, open_ = best.filter("bins <= bound"), best.filter("bins > bound")
        done = certified if done is None else done.unionByName(certified)
        if open_.isEmpty():
            return done
        again = stored(_packed(open_, partitions(open_), round_no, capacity), "packing")
        if sequences(again) >= sequences(open_):
            return done.unionByName(open_)
        best = again


def packed_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence and, if wanted, its token ids.

    A null text counts as empty, so such a document is its end token alone.  Repeated rows are
    packed each; no rows give no rows.
    """
    pieces = token_pieces(docs, shared_ranks(docs.sparkSession, ranks_path), id_col, text_col, with_ids=with_ids)
    if not with_ids:
        return pack(stored(pieces, "token-pieces"))
    # The ids stay behind while lengths are packed, and join their places once.
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    return pack(pieces.drop("ids")).join(pieces.select("number", "ids"), "number").drop("number")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1,024 tokens."""
    docs = read_table(spark, folder, "documents")
    return packed_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
