"""A bigram language model by deleted interpolation, trained on and applied to all documents.

The probability of a word after another mixes three estimates: the pair's share of the context's
occurrences, the word's share of all tokens, and an equal share for every word.  The weights depend
on how often the context occurs.  They are learned by expectation-maximisation on deleted counts:
each training token is predicted from the counts without itself.

Documents are handled in blocks.  A block asks for the corpus counts of its distinct words, then of
its distinct pairs; keys are dealt by hash to shards that add up what all blocks hold and answer
each one.  So every shuffled key is a distinct key of a block, not a token, and no table of counts
has to fit in one place.  Pairs with a word that no other block has are counted where they are.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table, stored

ship_by_value(__name__)

BLOCK_CHARS = 12_000_000
KEYS_PER_SHARD = 1_000_000
SMOOTHING = 0.1
EM_STEPS = 50
ANSWER = "block bigint, kind int, shard int, totals binary, n_tokens bigint, n_types bigint, evidence binary"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences, whose high bytes are mostly zero and stand together."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return _packed(steps.view(np.uint8).reshape(-1, 8).T)


def _unpacked_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(_unpacked(data, "u1").reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Numbering(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def document_blocks(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """One row per block: its document ids, their training flags and token counts, the hashes of its
    distinct words in order, their training counts, and its tokens as places in that order.

    Tokens are the runs of characters other than ASCII white space, with A-Z in lower case, and an
    empty word that ends each document.
    """
    def block(number: int, ids: list, flags: list, texts: list[str]) -> dict:
        numbers = _Numbering({b"": 0})
        tokens, lengths = [], []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").lower().split()
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            tokens.append(np.zeros(1, np.int32))
            lengths.append(len(words) + 1)
        flat = np.concatenate(tokens)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        flat = place[flat]
        known = np.bincount(flat[np.repeat(np.array(flags, bool), lengths)], minlength=len(order))
        return {"block": number, "ids": ids, "training": flags, "lengths": lengths,
                "n_words": len(order), "n_tokens": len(flat), "words": _packed_keys(hashes[order]),
                "counts": _packed(known.astype(np.int64)), "tokens": _packed(flat)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        ids, flags, texts, size = [], [], [], 0
        for batch in batches:
            for doc, flag, text in zip(batch["id"].tolist(), batch["training"].tolist(), batch["text"].tolist()):
                ids.append(doc)
                flags.append(flag)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield pd.DataFrame([block(number, ids, flags, texts)])
                    number, ids, flags, texts, size = number + 1, [], [], [], 0
        if ids:
            yield pd.DataFrame([block(number, ids, flags, texts)])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"block bigint, ids array<{id_type}>, training array<boolean>, lengths array<bigint>, "
                                 "n_words bigint, n_tokens bigint, words binary, counts binary, tokens binary")


def _slices(block: int, shards: int, keys: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """Rows (shard, block, keys, ...) of sorted keys, cut where the shard of a hash changes."""
    edges = np.searchsorted(keys, np.array([(i << 64) // shards for i in range(1, shards)], np.uint64))
    cuts = [0, *edges.tolist(), len(keys)]
    return pd.DataFrame([{"shard": i, "block": block, "keys": _packed_keys(keys[a:b])}
                         | {name: _packed(values[a:b]) for name, values in columns.items()}
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of half powers of two; 0 stands for none, 1 for one."""
    return np.where(counts > 0, 1 + np.rint(2 * np.log2(np.maximum(counts, 1))), 0).astype(np.uint8)


def _evidence(context: np.ndarray, word: np.ndarray, pair: np.ndarray) -> bytes:
    """Training tokens for each combination of the levels of their three counts."""
    used = pair > 0
    code = (context[used].astype(np.int64) << 16) | (word[used].astype(np.int64) << 8) | _level(pair[used])
    codes, at = np.unique(code, return_inverse=True)
    return np.stack([codes, np.bincount(at, weights=pair[used], minlength=len(codes)).astype(np.int64)]).tobytes()


def _answers(requests: DataFrame, kind: int) -> DataFrame:
    """Corpus totals of each request's keys, in the order of the keys."""
    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:  # evidence of pairs counted in their blocks
            return pd.DataFrame([{"block": -1, "kind": kind, "shard": key[0], "totals": b"", "n_tokens": 0, "n_types": 0,
                                  "evidence": data} for data in rows["keys"]])
        keys = [_unpacked_keys(k) for k in rows["keys"]]
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        counts = np.concatenate([_unpacked(c, "i8") for c in rows["counts"]])
        totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
        evidence = b""
        if "context" in rows:
            context, word = (np.concatenate([_unpacked(c, "u1") for c in rows[name]])[first] for name in ("context", "word"))
            evidence = _evidence(context, word, totals)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = pd.DataFrame({"block": rows["block"], "kind": kind, "shard": key[0],
                            "totals": [_packed(totals[part]) for part in np.split(at, ends)],
                            "n_tokens": 0, "n_types": 0, "evidence": b""})
        own = pd.DataFrame([{"block": -1, "kind": kind, "shard": key[0], "totals": b"", "n_tokens": int(totals.sum()),
                             "n_types": int((totals > 0).sum()), "evidence": evidence}])
        return pd.concat([out, own])

    return requests.groupBy("shard").applyInPandas(add, ANSWER)


def _totals(answers: pd.DataFrame, kind: int) -> np.ndarray:
    mine = answers[answers["kind"] == kind].sort_values("shard")
    return np.concatenate([np.empty(0, np.int64), *(_unpacked(t, "i8") for t in mine["totals"])])


class _Pairs:
    """Distinct (context, word) pairs of a block with their training counts."""

    def __init__(self, row: pd.Series, word_totals: np.ndarray):
        words, self.tokens = _unpacked_keys(row["words"]), _unpacked(row["tokens"], "i4")
        lengths, flags = np.array(row["lengths"]), np.array(row["training"], bool)
        end = np.searchsorted(words, np.uint64(xxhash.xxh3_64_intdigest(b"")))
        before = np.concatenate([[end], self.tokens[:-1]])  # a document starts after an end
        pairs, self.at = np.unique(before.astype(np.int64) * len(words) + self.tokens, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(words))
        self.counts = np.bincount(self.at[np.repeat(flags, lengths)], minlength=len(pairs)).astype(np.int64)
        # a word whose occurrences are all in this block has all its pairs here
        elsewhere = word_totals > _unpacked(row["counts"], "i8")
        self.asked = np.flatnonzero(elsewhere[self.context] & elsewhere[self.word])
        keys = _mixed(_mixed(words[self.context[self.asked]]) + words[self.word[self.asked]])
        order = np.argsort(keys)
        self.asked, self.keys = self.asked[order], keys[order]


def _pair_requests(blocks: DataFrame, answers: DataFrame, shards: int) -> DataFrame:
    """Requests for the pairs of each block; negative shards have the evidence of pairs counted in place."""
    def ask(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["shard", "block", "keys", "counts", "context", "word"]
        if block.empty:
            return pd.DataFrame(columns=columns)
        totals = _totals(answers, 1)
        pairs = _Pairs(block.iloc[0], totals)
        context, word = _level(totals[pairs.context]), _level(totals[pairs.word])
        asked = pairs.asked
        here = np.ones(len(pairs.counts), bool)
        here[asked] = False
        number = int(block["block"].iloc[0])
        own = {"shard": -1 - number % shards, "block": number, "counts": b"", "context": b"", "word": b"",
               "keys": _evidence(context[here], word[here], pairs.counts[here])}
        return pd.concat([pd.DataFrame([own]), _slices(number, shards, pairs.keys, counts=pairs.counts[asked],
                                                       context=context[asked], word=word[asked])])[columns]

    return (blocks.groupBy("block").cogroup(answers.filter("block >= 0").groupBy("block"))
            .applyInPandas(ask, "shard int, block bigint, keys binary, counts binary, context binary, word binary"))


def _gathered(evidence: DataFrame) -> np.ndarray:
    """Sum over all rows; the codes have three levels of at most 130 values, so it stays small."""
    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["evidence"]:
                code, weight = np.frombuffer(data, np.int64).reshape(2, -1)
                yield pd.DataFrame({"code": code, "weight": weight})

    summed = evidence.mapInPandas(unfold, "code bigint, weight bigint").groupBy("code").agg(F.sum("weight").alias("weight"))
    return summed.toPandas().to_numpy(np.int64).T


def learn_weights(evidence: np.ndarray, n_tokens: int, n_types: int) -> np.ndarray:
    """Mixture weights (pair, word, equal share) for each level of the context's count.

    evidence: codes of three count levels and the training tokens that have them.  The levels turn
    back into counts, less the token that is predicted.
    """
    code, weight = evidence
    context, word, pair = code >> 16, (code >> 8) & 255, code & 255
    count = lambda level: np.where(level > 0, 2.0 ** ((level - 1) / 2), 0)
    estimates = np.stack([np.maximum(count(pair) - 1, 0) / np.maximum(count(context) - 1, 1),
                          np.maximum(count(word) - 1, 0) / max(n_tokens - 1, 1),
                          np.full(len(code), 1 / (n_types + 1))])
    estimates[0] = np.minimum(estimates[0], 1)
    level = np.maximum(context - 1, 0)  # the level of the count without the predicted token
    weights = np.full((256, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # a context that was never seen
    for _ in range(EM_STEPS):
        share = weights[level].T * estimates
        share *= weight / share.sum(axis=0)
        # a token for each part keeps all weights above nothing; levels without evidence keep theirs
        sums = np.stack([np.bincount(level, weights=s, minlength=256) for s in share], axis=1)
        seen = sums.sum(axis=1) > 0
        weights[seen] = (sums[seen] + 0.1) / (sums[seen] + 0.1).sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document by the model trained on the rows where ``training`` is true.

    Returns id, training, n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (log10 probability under smoothed word counts alone) and score (the model's).  A
    null text counts as empty and has its end token only.  Without training texts all words are
    equally unknown.
    """
    blocks = stored(document_blocks(docs, id_col, text_col, training), "lm-blocks")
    size = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    word_shards, pair_shards = (max(1, -(-(n or 0) // KEYS_PER_SHARD)) for n in size)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _slices(row.block, word_shards, _unpacked_keys(row.words), counts=_unpacked(row.counts, "i8"))

    words = stored(_answers(blocks.select("block", "words", "counts")
                            .mapInPandas(ask, "shard int, block bigint, keys binary, counts binary"), 1), "lm-words")
    n_tokens, n_types = (n or 0 for n in words.agg(F.sum("n_tokens"), F.sum("n_types")).first())
    pairs = stored(_answers(_pair_requests(blocks.drop("ids"), words, pair_shards), 2), "lm-pair-counts")
    weights = learn_weights(_gathered(pairs.filter("block < 0").select("evidence")), n_tokens, n_types)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = [id_col, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if block.empty:
            return pd.DataFrame(columns=columns)
        row, totals = block.iloc[0], _totals(answers, 1)
        own = _Pairs(row, totals)
        counts = own.counts.copy()
        counts[own.asked] = _totals(answers, 2)
        context, word = totals[own.context], totals[own.word]
        mix = weights[_level(context)]
        p = (mix[:, 0] * counts / np.maximum(context, 1) + mix[:, 1] * word / max(n_tokens, 1)
             + mix[:, 2] / (n_types + 1))
        base = np.log10((totals + SMOOTHING) / (n_tokens + SMOOTHING * (n_types + 1)))
        starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]])
        return pd.DataFrame({id_col: list(row["ids"]), "training": row["training"], "n_tokens": row["lengths"],
                             "n_known": np.add.reduceat((totals[own.tokens] > 0).astype(np.int64), starts),
                             "train_tokens": n_tokens, "base_score": np.add.reduceat(base[own.tokens], starts),
                             "score": np.add.reduceat(np.log10(p)[own.at], starts)})[columns]

    return (blocks.groupBy("block").cogroup(words.unionByName(pairs).filter("block >= 0").groupBy("block"))
            .applyInPandas(score, f"`{id_col}` {id_type}, training boolean, n_tokens bigint, n_known bigint, "
                                  "train_tokens bigint, base_score double, score double"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model trained on nine tenths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10))
    scores = score_texts(read_table(spark, folder, "documents"), fold != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
