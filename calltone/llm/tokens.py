"""Byte-level BPE token ids from a public rank file."""

import base64
import os

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from calltone.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Splits a text into the pieces that merges do not cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's content for all executors, which need not have the file (about 1 MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines()) if token}


class Encoder:
    """Token ids of whole texts; special tokens in a text are ordinary text."""

    def __init__(self, ranks: Broadcast):
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=parse_ranks(ranks.value), special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text or ""), np.uint32)
