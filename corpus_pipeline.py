"""Turn the documents of a folder into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of the documents they were given; the source mix adds
its order, which packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.mixing import mix_sources, tempered_weights
from martflow.llm.near_duplicates import duplicate_classes
from martflow.llm.packing import pack_documents
from martflow.llm.quality import PIECES, judge_quality
from martflow.llm.secrets import mask_secrets, scan_secrets
from martflow.llm.tokens import tokenizer_path
from martflow.sources import Tables, scratch_dir


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole documents in one column and what a job reads beside it, so that no column
    of theirs meets one that the job adds."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the word rules and the fertility bands of their language and length."""
    judged = judge_quality(carried(docs, "text", "lang"), tokenizer_path(PIECES), keep_text=False)
    return judged.filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows that share an id are one document and stay together.
    """
    classes = duplicate_classes(docs.select("doc_id", "text")).filter("doc_id <=> component_id").select("component_id").distinct()
    kept = carried(docs, "doc_id").join(classes, F.expr("doc_id <=> component_id"), "left_semi")
    return kept.select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked and ``n_chars`` counted anew where it changed."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    masked = mask_secrets(scan_secrets(docs.select(others, "text")))
    size = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("text"), "n_chars": size}
    return masked.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, in files that follow the order of the source mix, with its
    place there: ``mix_slot`` and ``mix_place``."""
    mixed = mix_sources(docs, tempered_weights(docs))
    order = ["mix_slot", "mix_place"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences, which follow the source mix."""
    return pack_documents(docs, tokenizer_path(), order=("mix_slot", "mix_place"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mix", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    docs = Tables(spark, sf_dir).documents
    folder = scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
