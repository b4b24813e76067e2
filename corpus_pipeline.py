"""Prepare a corpus for training: identify languages, drop near copies and benchmark leaks, mix sources, write token ids.

Each stage reads the rows that the one before it kept, from a table in the shared checkpoint folder. Rows
are judged by their own text, also where several share a doc_id. A null text is dropped by the first stage,
an empty table passes through all of them, and extra columns are kept until the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.common import free_shuffles, materialise, read_documents
from bazaar.llm.decontamination import without_contamination
from bazaar.llm.language_id import identified_rows
from bazaar.llm.mixing import mixed_rows
from bazaar.llm.simhash import without_near_copies
from bazaar.llm.token_files import token_file_digests
from bazaar.llm.vocabulary import tokenizer_path


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified."""
    return identified_rows(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    return without_contamination(docs, read_documents(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share; documents taken several times are repeated."""
    return mixed_rows(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document in them."""
    return token_file_digests(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("language ID", identify), ("SimHash near-dedup", drop_near_copies), ("benchmark decontamination", decontaminate),
          ("source mixing", mix), ("token files", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        free_shuffles(spark)
    return docs
