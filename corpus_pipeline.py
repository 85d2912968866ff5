"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the documents of the next one. All stages but the
last return the columns they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import exact_dedup, length_buckets, line_quality, secret_scan, simhash
from reelframe.llm.text import unused_name, whole
from reelframe.llm.token_counts import TokenCounter
from reelframe.session import job_dir


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The given columns with a new text, and its length where that is a column."""
    lengths = {"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {}
    return docs.withColumns({"text": F.col(text), **lengths}).select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and bad lines of the others."""
    verdicts = line_quality.assess(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), carry="row")
    cleaned = unused_name(docs.columns, "cleaned_text")
    kept = verdicts.where("kept").select("row.*", F.col("cleaned_text").alias(cleaned))
    return _with_text(kept, docs.columns, cleaned)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    spans, masked = unused_name(docs.columns, "secrets"), unused_name(docs.columns, "masked_text")
    found = secret_scan.find_secrets(docs, spans_col=spans)
    return _with_text(found.withColumn(masked, secret_scan.mask_spans(whole("text"), F.col(spans))), docs.columns, masked)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every token sequence to a padded batch."""
    counter = TokenCounter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return length_buckets.pack(docs.select("doc_id", counter.count("text").alias("n_tokens")))


STAGES = [
    ("quality_rules", clean_lines),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; their tables stay in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = job_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
