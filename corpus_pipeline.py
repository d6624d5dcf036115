"""From raw documents to token records: the corpus operators in the order in which they build training data.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written and read again before the next one.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.decontaminate import drop_leaks
from adtally.llm.near_duplicates import drop_near_duplicates
from adtally.llm.queries import END_ID, SOURCE_WEIGHTS, table, tokenizer_file
from adtally.llm.source_mix import mixed_documents
from adtally.llm.storage import stored
from adtally.llm.token_records import write_token_records
from adtally.llm.toxicity import drop_toxic
from adtally.session import work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    return drop_toxic(docs, table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    return drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token records to a new folder and return their index."""
    path = work_dir(spark, "token-records")
    return write_token_records(docs, path, tokenizer_file(), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
