"""Turn raw documents into token ids for training.

Each stage reads what the stage before it kept: low-quality documents go, then exact
copies, then near copies; sources are mixed to their target weights, and the mix is
encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keystride.llm._tables import stored
from keystride.llm.exact import drop_exact_copies
from keystride.llm.mixing import apply_mix, mix
from keystride.llm.pieces import encode_texts
from keystride.llm.quality import drop_low_quality
from keystride.llm.simhash import drop_near_copies


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text."""
    return drop_exact_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target shares."""
    return apply_mix(docs, mix(docs))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", keep_distinct),
    ("near copies", keep_unlike),
    ("source mix", mix_sources),
    ("token ids", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
