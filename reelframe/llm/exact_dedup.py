"""Exact duplicates: texts that are equal once blanks are removed.

Rows are grouped by a 128-bit hash of the normalised text together with the
text itself, so two texts whose hashes collide stay two groups. Equal texts
are combined before the shuffle, so a text with very many copies sends one row
per task. Only ids and hashes are shuffled to give every row its verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.text import BLANK, whole
from reelframe.session import shared_dir


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points before normalisation
    stays, then the one with the smallest id. A null text counts as empty, so
    null, empty and blank texts form one group. Rows that repeat an id are
    counted one by one and share the verdict of that id. No rows give no rows.
    Other columns of `docs` are ignored.
    """
    text = whole(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, BLANK + "+", "").alias("content"),
    ).withColumn("hash", F.unhex(F.md5("content")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "hash", F.sha2("content", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size"
        )
    )
    return (
        rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, all columns unchanged.

    It is the row that `exact_duplicates` keeps. Where several rows share its
    id, or have none, one of those with that text stays.
    """
    shared_dir(docs.sparkSession)
    verdicts = exact_duplicates(docs, id_col, text_col).groupBy("doc_id", "text_sha256")
    counted = verdicts.agg(F.count(F.lit(1)).alias("times"), F.first("kept").alias("kept")).checkpoint()
    kept = counted.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_hash"))
    repeated = counted.groupBy("doc_id").agg(F.sum("times").alias("times")).where("times > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
    is_repeated = kept["_kept_id"].eqNullSafe(repeated["doc_id"])
    single, shared = kept.join(repeated, is_repeated, "left_anti"), kept.join(repeated, is_repeated, "left_semi")
    # Only rows with repeated ids are told apart by their texts.
    text = whole(text_col)
    rows = docs.select(
        F.struct("*").alias("_row"),
        F.col(id_col).alias("_id"),
        F.sha2(F.regexp_replace(text, BLANK + "+", ""), 256).alias("_hash"),
        F.length(text).alias("_n_chars"),
    )
    same = F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash"))
    chosen = rows.join(shared, same, "left_semi").groupBy("_hash").agg(F.max_by("_row", "_n_chars").alias("_row"))
    return docs.join(single, docs[id_col].eqNullSafe(single["_kept_id"]), "left_semi").unionByName(chosen.select("_row.*"))
