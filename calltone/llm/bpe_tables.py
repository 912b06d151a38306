"""Byte-level BPE encoding and decoding with recursive SQL in DuckDB, inside each Spark partition.

A text is split into pieces that merges do not cross.  Each distinct piece of a batch becomes rows
of (piece, position, token), at first one row per byte.  The recursive query joins neighbouring
tokens with the table of merges and contracts each piece's leftmost pair of the lowest rank, until
no piece has a pair left.  Pieces repeat a lot, so their ids are kept for later batches.

The query keeps the rows of every step, so a long piece (text without spaces) is encoded in
overlapping windows.  Where two windows hold the same token at the same place, every pair of
neighbours around it has been contracted to the end in one of them, so that they can be joined there.
"""

from collections.abc import Iterator
from itertools import islice

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table
from calltone.llm.tokens import SPLIT_PATTERN, parse_ranks, shared_ranks, tokenizer_file

ship_by_value(__name__)

KEPT_PIECES = 500_000
BYTES_PER_QUERY = 200_000
TEXTS_PER_STEP = 1_000
#: Windows are two strides wide.  Runs of one character start alike in each: 96 is divisible by 3 and by 32.
STRIDE = 96

#: `pair` holds both tokens, `merge` the rank of the merged token in its upper half.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT (head.id::BIGINT << 32) + tail.id AS pair, whole.id::BIGINT << 32 AS merge
FROM (SELECT *, unnest(range(1, len(hex) // 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:2 * cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[2 * cut + 1:]
"""

ENCODE_SQL = """
WITH RECURSIVE contracted AS (
    SELECT piece, position, token, 0 AS step FROM bytes
    UNION ALL (
    WITH pairs AS MATERIALIZED (
        SELECT piece, position, token, step, before, merge + position AS place
        FROM (SELECT *, lag(position) OVER along AS before,
                     CASE WHEN lead(piece) OVER along = piece
                          THEN (token::BIGINT << 32) + lead(token) OVER along END AS pair
              FROM contracted WINDOW along AS (ORDER BY position)) AS neighbours
        LEFT JOIN merges USING (pair)),
    lowest AS (
        SELECT piece, min(place) >> 32 AS merged, min(place) & 4294967295 AS leftmost
        FROM pairs WHERE place IS NOT NULL GROUP BY piece)
    SELECT piece, position, CASE WHEN position = leftmost THEN merged::INTEGER ELSE token END, step + 1
    FROM pairs JOIN lowest USING (piece)
    WHERE before IS DISTINCT FROM leftmost))
SELECT piece, token
FROM contracted JOIN (SELECT piece, max(step) AS step FROM contracted GROUP BY piece) USING (piece, step)
ORDER BY position
"""

DECODE_SQL = """
SELECT piece, unhex(string_agg(hex, '' ORDER BY position)) AS text
FROM tokens LEFT JOIN vocabulary ON id = token
GROUP BY piece
"""


class TokenTables:
    """The vocabulary and merges of one rank file in a DuckDB of this process.

    Ids are held as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: bytes):
        vocabulary = parse_ranks(ranks)
        self._whole = {token: id_.to_bytes(4, "little") for token, id_ in vocabulary.items()}
        self._of_byte = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        self._length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._length[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._db = duckdb.connect(config={"threads": 1})
        self._db.register("ranks", pa.table({"id": pa.array(vocabulary.values(), pa.int32()),
                                             "hex": [token.hex() for token in vocabulary]}))
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM ranks")
        self._db.execute(MERGES_SQL)
        self.ids_of: dict[str, bytes] = {}
        self.bytes_of: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, ranks: Broadcast) -> "TokenTables":
        """The tables of this Python worker; kept with the broadcast, they serve its later tasks too."""
        if not hasattr(ranks, "token_tables"):
            ranks.token_tables = cls(ranks.value)
        return ranks.token_tables

    def learn(self, pieces: set[str]) -> None:
        """Makes ``ids_of`` and ``bytes_of`` hold all ``pieces``."""
        if len(self.ids_of) > KEPT_PIECES:
            self.ids_of.clear()
            self.bytes_of.clear()
        new = [piece for piece in pieces if piece not in self.ids_of]
        ids = self.encode([piece.encode("utf-8", "replace") for piece in new])
        self.bytes_of.update(zip(new, self.decode(ids)))
        self.ids_of.update(zip(new, ids))

    def _rows(self, name: str, query: str, sizes: list[int], tokens: np.ndarray) -> pa.Table:
        """Runs ``query`` over the table ``name`` of (piece, position, token)."""
        self._db.register(name, pa.table({"piece": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                                          "position": np.arange(len(tokens), dtype=np.int64),
                                          "token": tokens.astype(np.int32, copy=False)}))
        return self._db.sql(query).to_arrow_table()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; a piece that is a token by itself needs no merges."""
        ids = [self._whole.get(piece, b"") for piece in pieces]
        starts = {i: range(0, max(len(pieces[i]) - STRIDE, 1), STRIDE)
                  for i, known in enumerate(ids) if not known and pieces[i]}
        windows = iter(self._contracted([pieces[i][s:s + 2 * STRIDE] for i in starts for s in starts[i]]))
        for i, own in starts.items():
            ids[i] = next(windows) if len(own) == 1 else self._joined(pieces[i], own, list(islice(windows, len(own))))
        return ids

    def _contracted(self, pieces: list[bytes]) -> list[bytes]:
        """Ids by the recursive query; pieces of similar length, which need as many steps, run together."""
        ids = [b""] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        ends = np.cumsum([len(pieces[i]) for i in order])
        start = 0
        while start < len(order):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BYTES_PER_QUERY, "right")))
            group = order[start:end]
            content = np.frombuffer(b"".join([pieces[i] for i in group]), np.uint8)
            found = self._rows("bytes", ENCODE_SQL, [len(pieces[i]) for i in group], self._of_byte[content])
            tokens, at = found["token"].to_numpy().astype("<u4").tobytes(), 0
            for i, size in zip(group, np.bincount(found["piece"].to_numpy(), minlength=len(group)).tolist()):
                ids[i] = tokens[at:at + 4 * size]
                at += 4 * size
            start = end
        return ids

    def _joined(self, piece: bytes, starts: range, windows: list[bytes]) -> bytes:
        """Ids of a long piece from those of its windows."""
        tokens = self._placed(windows[0], 0)
        for start, window in zip(starts[1:], windows[1:]):
            back, following = 1, self._placed(window, start)
            while not (shared := set(tokens[-2 * STRIDE:]).intersection(following)):
                # Windows out of step: begin at a token found before, further back each time.
                back = min(2 * back, len(tokens))
                begin = tokens[-back][0]
                following = self._placed(self._contracted([piece[begin:start + 2 * STRIDE]])[0], begin)
                if begin == 0:
                    tokens = following
            seam = sorted(shared)[len(shared) // 2]
            following = following[following.index(seam):]
            del tokens[tokens.index(seam, max(0, len(tokens) - 2 * STRIDE)):]
            tokens += following
        return np.array([token for _, token in tokens], "<u4").tobytes()

    def _placed(self, ids: bytes, start: int) -> list[tuple[int, int]]:
        """(first byte, id) of each token of a window that begins at ``start``."""
        tokens = np.frombuffer(ids, "<u4")
        ends = start + np.cumsum(self._length[tokens])
        return list(zip((ends - self._length[tokens]).tolist(), tokens.tolist()))

    def decode(self, sequences: list[bytes]) -> list[bytes]:
        """Bytes of each id sequence; ids outside the vocabulary give nothing."""
        out = [b""] * len(sequences)
        found = self._rows("tokens", DECODE_SQL, [len(ids) // 4 for ids in sequences],
                           np.frombuffer(b"".join(sequences), "<u4"))
        for piece, text in zip(found["piece"].to_pylist(), found["text"].to_pylist()):
            out[piece] = text or b""
        return out


def encode_texts(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``ids`` (little-endian unsigned 32-bit token ids) and ``decoded``, the bytes
    that these ids stand for.

    Special tokens in a text are ordinary text.  A null or empty text has no ids.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, split = TokenTables.of_worker(ranks), regex.compile(SPLIT_PATTERN).findall
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_STEP):
                rows = batch.iloc[start:start + TEXTS_PER_STEP]
                texts = [split(text or "") for text in rows[text_col]]
                tables.learn(set().union(*texts))
                yield pd.DataFrame({id_col: rows[id_col],
                                    "ids": [b"".join(map(tables.ids_of.__getitem__, t)) for t in texts],
                                    "decoded": [b"".join(map(tables.bytes_of.__getitem__, t)) for t in texts]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(run, f"`{id_col}` {id_type}, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    ranks = shared_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_texts(read_table(spark, folder, "documents"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
