"""Turn the documents table into padded training batches.

Each stage takes all that the one before kept, as a written table: good
documents, one of each group of near duplicates, no passages repeated from
other documents, and finally a batch for every document that has text left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.minhash_dedup import near_duplicates
from courtline.llm.packing import pack_tokens
from courtline.llm.quality import quality_score
from courtline.llm.storage import corpus_table, stored
from courtline.llm.substring_dedup import remove_repeats

NEAR_DUPLICATE_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(docs, corpus_table(spark, sf_dir, "labels")) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text one stays.
    """
    kept = stored(near_duplicates(docs, NEAR_DUPLICATE_PERCENT).where("kept").groupBy("doc_id", "text_hash")
                  .agg(F.count(F.lit(1)).alias("rows")), "kept-documents")
    rows, chosen = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d"), kept.alias("k")
    out = rows.join(chosen, F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
                    & (F.col("d._text_hash") == F.col("k.text_hash")), "left_semi").drop("_text_hash")
    return out if kept.where("rows > 1").isEmpty() else out.dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that documents share, and documents left without words."""
    left = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("text"), "n_chars": left.cast(docs.schema["n_chars"].dataType)}
    return remove_repeats(docs).where((F.col("removed_words") == 0) | (F.length(F.trim("text")) > 0)) \
        .select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a padded batch."""
    return pack_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
