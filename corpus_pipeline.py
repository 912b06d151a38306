"""From raw documents to packed training sequences, one written table per stage."""

from pyspark.sql import DataFrame, SparkSession

from calltone.llm.exact_duplicates import drop_exact_duplicates
from calltone.llm.near_duplicates import drop_near_duplicates
from calltone.llm.packing import packed_texts
from calltone.llm.quality import keep_good_texts
from calltone.llm.storage import read_table, stored
from calltone.llm.tokens import tokenizer_file


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_texts(docs, read_table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of identical texts."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents, in pieces with their places in sequences."""
    return packed_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each reads what the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
