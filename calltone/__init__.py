"""Earnings-call tone analytics on Spark.

The package turns multi-speaker call transcripts into speaker blocks, scores
each block with a lexicon and a classifier, and aggregates the scores into
role-level and call-level tables plus dashboard measures.  Every operator is
a DataFrame transformation; the batch jobs in ``calltone.plans`` and the
streaming jobs in ``calltone.streaming`` chain them.
"""

from calltone.schemas import CALL_KEY, BLOCK_KEY

__all__ = ["CALL_KEY", "BLOCK_KEY"]
