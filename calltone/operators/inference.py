"""Batched model inference over speaker blocks.

``classify_with_model`` runs a text classifier that the caller supplies as
a loader: a zero-argument function returning an object with ``labels``
(label order of the model's outputs) and ``logits(texts, max_tokens)``
(one row of logits per text); ``length(text)``, if it has one, measures a
text for batching in place of its characters.  The loader runs once per
Python worker and the model is reused for every partition that worker
handles; texts go to the model in batches of ``batch_size`` of like length,
taken from an Arrow record batch.  Blank texts skip the model and get
neutral with confidence 0.0.

``OnnxTextClassifier`` is a ready loader target for a transformer exported
to ONNX with a ``tokenizer.json``: it truncates each text to ``max_tokens``
model tokens and pads per batch.  ``pretrained_classifier`` runs one whose
files are the rows of a table.  It first deals the blocks evenly over more
tasks than there are cores, as labelling takes far longer than moving them.
"""

import json
import sys
import uuid
from functools import lru_cache
from itertools import chain, islice
from types import ModuleType

import numpy as np
from pyspark.sql import DataFrame, types as T

from calltone.functions.shipping import ship_by_value
from calltone.sources.landing import MissingInputError

ship_by_value(__name__)

BATCH_SIZE = 16
MAX_TOKENS = 256
# Words whose ids a model's tokenizer keeps; the rarely used ones are encoded again.
CACHED_WORDS = 100_000
# Padded tokens that go through a model together; the attention over more of them leaves a core's cache.
TOKENS_AT_ONCE = 512
TASKS_PER_CORE = 4
BLANK_LABEL = "neutral"

WORKER_MODELS = "calltone_worker_models"


def _model(key, loader):
    """The worker's model for ``key``; only the latest is kept.

    Every task gets its own copy of this module's functions and globals, so the model hangs on a
    module that all tasks of the worker share.
    """
    kept = vars(sys.modules.setdefault(WORKER_MODELS, ModuleType(WORKER_MODELS)))
    if kept.get("key") != key:
        kept.update(key=None, model=None)
        kept.update(model=loader(), key=key)
    return kept["model"]


def _dealt_evenly(blocks: DataFrame) -> DataFrame:
    """The blocks in equal shares, whatever files they come from, so that no core waits for another's file."""
    spark = blocks.sparkSession
    return blocks.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                  TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def softmax_decode(logits: np.ndarray, labels):
    """(labels, confidences): argmax of the softmax, ties to the first label."""
    z = logits - logits.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    best = p.argmax(axis=1)
    return [labels[i] for i in best], p[np.arange(len(best)), best]


def classify_with_model(blocks: DataFrame, loader, model_key: str, text_col: str = "clean_text",
                        label_col: str = "finbert_sentiment", conf_col: str = "finbert_confidence",
                        batch_size: int = BATCH_SIZE, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add the model's label and confidence to every block."""
    out_schema = T.StructType(blocks.schema.fields + [T.StructField(label_col, T.StringType()),
                                                      T.StructField(conf_col, T.DoubleType())])

    def run(frames):
        model = _model(model_key, loader)
        length = getattr(model, "length", len)
        for frame in frames:
            texts = frame[text_col].fillna("").to_numpy(dtype=object)
            labels = np.full(len(frame), BLANK_LABEL, dtype=object)
            confs = np.zeros(len(frame))
            # A batch is padded to its longest text, so texts of like length share one.
            todo = sorted((i for i, text in enumerate(texts) if text.strip()), key=lambda i: length(texts[i]))
            for start in range(0, len(todo), batch_size):
                chunk = todo[start:start + batch_size]
                logits = np.asarray(model.logits([texts[i] for i in chunk], max_tokens), dtype="float64")
                labels[chunk], confs[chunk] = softmax_decode(logits, model.labels)
            yield frame.assign(**{label_col: labels, conf_col: confs})

    return blocks.mapInPandas(run, out_schema)


class OnnxTextClassifier:
    """A sequence classifier exported to ONNX, with its Hugging Face ``tokenizer.json``."""

    def __init__(self, model: str | bytes, tokenizer: bytes, labels):
        import onnxruntime
        from tokenizers import Tokenizer

        self.labels = list(labels)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # a task has one core
        self.session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.inputs = {i.name for i in self.session.get_inputs()}
        self.word_ids = lru_cache(CACHED_WORDS)(lambda word: self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.ends = self._ends(json.loads(tokenizer))

    def _ends(self, parts):
        """Ids before and after every text, if the tokenizer reads each word by itself, as BERT's does; else None."""
        kinds = [(parts.get(name) or {}).get("type") for name in ("normalizer", "pre_tokenizer", "model")]
        if kinds != ["BertNormalizer", "BertPreTokenizer", "WordPiece"] or any(
                " " in token["content"] for token in parts.get("added_tokens") or ()):
            return None
        ids = self.tokenizer.encode("a").ids
        return (ids[0], ids[-1]) if ids[1:-1] == self.word_ids("a") else None

    def length(self, text):
        """Model tokens of a text, or its characters where counting those takes a second encoding."""
        return sum(len(self.word_ids(word)) for word in text.split(" ")) if self.ends else len(text)

    def encoded(self, texts, max_tokens):
        """Model inputs of a batch by name, padded to its longest text."""
        if not self.ends:
            self.tokenizer.enable_truncation(max_tokens)
            self.tokenizer.enable_padding()
            found = self.tokenizer.encode_batch(texts)
            return {"input_ids": np.array([e.ids for e in found], dtype="int64"),
                    "attention_mask": np.array([e.attention_mask for e in found], dtype="int64"),
                    "token_type_ids": np.array([e.type_ids for e in found], dtype="int64")}
        first, last = self.ends
        rows = [[first, *islice(chain.from_iterable(map(self.word_ids, text.split(" "))), max_tokens - 2), last]
                for text in texts]
        ids = np.zeros((len(rows), max(map(len, rows))), dtype="int64")
        mask = np.zeros_like(ids)
        for i, row in enumerate(rows):
            ids[i, :len(row)] = row
            mask[i, :len(row)] = 1
        return {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}

    def logits(self, texts, max_tokens):
        feed = {k: v for k, v in self.encoded(texts, max_tokens).items() if k in self.inputs}
        step = max(1, TOKENS_AT_ONCE // feed["input_ids"].shape[1])
        return np.concatenate([self.session.run(None, {k: v[start:start + step] for k, v in feed.items()})[0]
                               for start in range(0, len(texts), step)])


MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")


def pretrained_classifier(files: DataFrame, **options):
    """A function that adds label and confidence of the exported classifier to blocks.

    ``files`` holds the classifier's files as rows of (file, content); a missing one is reported here,
    before any block is read.  They reach every executor once, by broadcast; a model's size does not
    depend on the blocks.
    """
    content = {r.file: bytes(r.content) for r in files.where(files.file.isin(*MODEL_FILES)).collect()}
    if missing := [name for name in MODEL_FILES if name not in content]:
        raise MissingInputError(f"classifier model lacks file(s): {', '.join(missing)}")
    names = json.loads(content["config.json"])["id2label"]
    labels = [names[i].lower() for i in sorted(names, key=int)]
    shared = files.sparkSession.sparkContext.broadcast(content)
    load = lambda: OnnxTextClassifier(shared.value["model.onnx"], shared.value["tokenizer.json"], labels)
    key = uuid.uuid4().hex
    return lambda blocks: classify_with_model(_dealt_evenly(blocks), load, key, **options)
