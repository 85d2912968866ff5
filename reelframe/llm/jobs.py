"""One runnable job per corpus operator: `job(spark, folder) -> DataFrame`.

Each job applies its operator to the whole table in `folder` and returns a
compact digest of the result, one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    exact_dedup,
    length_buckets,
    line_quality,
    passage_dedup,
    periodic_runs,
    personal_data,
    phrase_index,
    secret_scan,
    simhash,
    url_rules,
    whitening,
)
from reelframe.llm.byte_codec import ByteCodec
from reelframe.llm.text import whole
from reelframe.llm.token_counts import TokenCounter

CONTEXT_TOKENS = 1024
# Sites and sections by host, path and verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return line_quality.assess(_documents(spark, folder)).drop("cleaned_text")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds and all spans."""
    found = secret_scan.find_secrets(_documents(spark, folder).select("doc_id", "text"))
    base = secret_scan.spans_of_kind("_secrets", "assign", "access", "hex")
    return found.select(
        "doc_id",
        *[
            F.size(secret_scan.spans_of_kind("_secrets", kind)).cast("long").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(secret_scan.secret_spans(base), 256).alias("base_sha256"),
        secret_scan.secret_spans("_secrets").alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    counter = TokenCounter(spark, _vocabulary("byte_bpe_50k.json"))
    return (
        _documents(spark, folder)
        .select(
            "doc_id", F.octet_length(whole("text")).cast("long").alias("n_bytes"), counter.count("text").alias("n_tokens")
        )
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = ByteCodec(spark, _vocabulary("byte_bpe_50k.tiktoken"))
    digests = _documents(spark, folder).select("doc_id", codec.round_trip("text").alias("digests"))
    return digests.select("doc_id", "digests.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier documents."""
    cleaned = passage_dedup.remove_repeats(_documents(spark, folder), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides about every page's URL, and how."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
    return judged.select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The batch and padded length of every token sequence of the documents."""
    counter = TokenCounter(spark, _vocabulary("byte_bpe_50k.json"))
    lengths = _documents(spark, folder).select("doc_id", counter.count("text").alias("n_tokens"))
    return length_buckets.pack(lengths)


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the ruled kinds and all spans."""
    docs = _documents(spark, folder)
    found = docs.select("doc_id", personal_data.personal_spans("text", personal_data.learn(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    ruled = F.filter("spans", lambda s: s["ruled"])
    counts = [_count_of(ruled, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, in steps of 1/256."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), steps=256, components=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, in passages of ten words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return phrase_index.contamination(_documents(spark, folder), items, window=10).select(
        "doc_id",
        F.col("n_terms").alias("n_words"),
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the longest one, and digests of all and of the text without them."""
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The greatest length, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
