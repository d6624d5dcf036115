"""The corpus operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and reads whole tables.  Those over ``documents`` return one row per document,
unless their docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontaminate import find_leaks
from adtally.llm.exact_duplicates import exact_duplicates
from adtally.llm.language_id import languages
from adtally.llm.lexical_search import search
from adtally.llm.near_duplicates import near_duplicates
from adtally.llm.quality import quality_scores
from adtally.llm.repeated_passages import cut_repeated_passages
from adtally.llm.secret_scan import scan_secrets
from adtally.llm.source_mix import mix_copies, word_count
from adtally.llm.storage import find_package, stored
from adtally.llm.token_records import read_token_records, write_token_records
from adtally.llm.toxicity import toxicity_scores
from adtally.llm.vector_codes import vector_codes
from adtally.llm.web_archives import read_archives, write_archives
from adtally.session import work_dir

END_ID = 1
SOURCE_WEIGHTS = [5, 2, 1]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and summarise the ids of each."""
    path = work_dir(spark, "token-records")
    index = write_token_records(table(spark, tables_dir, "documents"), path, tokenizer_file(), END_ID)
    return read_token_records(index, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes of each document."""
    sized = stored(table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return (mix_copies(sized, SOURCE_WEIGHTS)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely secrets in each document."""
    found = scan_secrets(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def fold(folds: int) -> Column:
    """Remainder of the CRC-32 of a document's id, written as text; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    scored = toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), fold(5) != 0, ["doc_id"])
    return scored.select("row.doc_id", "score").select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labelled ones."""
    scored = quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), fold(4) != 2)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that name theirs."""
    found = languages(table(spark, tables_dir, "documents"), fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy, with the item and how well it aligns."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document when passages of 50 bytes from earlier documents are cut out."""
    cut = cut_repeated_passages(table(spark, tables_dir, "documents"), size=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item by the terms they share."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=50)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and tell from the archives what became of each page."""
    path = work_dir(spark, "web-archives")
    index = write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, index, path).drop("payload")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-byte code for each usable embedding, with the error it makes."""
    return vector_codes(table(spark, tables_dir, "embeddings")).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
