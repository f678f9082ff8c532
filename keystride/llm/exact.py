"""Exact duplicates through an extendible-hash index on shared files.

The index holds one entry per distinct text: its digest, the document that stays and
the number of copies.  Entries lie in bucket folders named by the leading bits of
the digest's 64-bit hash.  Where a bucket would hold more than ``bucket_entries`` entries
the directory doubles, one more bit at a time, until every bucket fits; hashes fill the
buckets evenly, so all split together.  Every task that writes the index owns a range of
hashes, and so a few neighbouring buckets.

Documents find their entry by bucket and hash.  Entries with the same hash form a chain
and are told apart by the bytes of their SHA-256 digest.  Copies collapse before the
index is built, so one text shared by a third of all rows is one entry.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.llm._tables import join_hot, stored
from keystride.session import new_run_dir

BUCKET_ENTRIES = 2_000_000


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def bucket(bits: int) -> Column:
    """The bucket of column ``hash`` in a directory of 2 ** ``bits`` buckets."""
    # two shifts, since a shift by all 64 bits would change nothing
    return F.shiftrightunsigned(F.shiftrightunsigned("hash", 1), 63 - bits)


def directory_bits(entries: DataFrame, bucket_entries: int) -> int:
    """Leading hash bits needed so that no bucket holds more than ``bucket_entries`` entries."""
    # fewer buckets than this can't hold all entries, however even they are
    bits = max(0, (entries.count() - 1) // bucket_entries).bit_length()
    while 0 < bits < 32:
        fullest = entries.groupBy(bucket(bits).alias("bucket")).count().agg(F.max("count")).first()[0]
        if fullest <= bucket_entries:
            break
        bits += 1
    return bits


def build_index(keyed: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Index rows of (doc_id, hash, text_sha256).

    Returns the stored index (hash, text_sha256, keep_id, group_size, bucket) and the bits of its directory.
    """
    entries = stored(keyed.groupBy("hash", "text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "exact-entries")
    bits = directory_bits(entries, bucket_entries)
    placed = entries.withColumn("bucket", bucket(bits))
    path = new_run_dir(keyed.sparkSession, "exact-index")
    placed.repartitionByRange("bucket", "hash").write.partitionBy("bucket").parquet(path)
    return keyed.sparkSession.read.schema(placed.schema).parquet(path), bits


def look_up(keyed: DataFrame, index: DataFrame, bits: int) -> DataFrame:
    """Rows of (doc_id, hash, text_sha256) with keep_id and group_size of their text's entry; unknown texts are left out."""
    entries = index.withColumn("copies", F.col("group_size"))
    return join_hot(keyed.withColumn("bucket", bucket(bits)), entries, ["bucket", "hash", "text_sha256"], "copies")


def exact_groups(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null and empty texts are equal.
    The largest doc_id of each group stays.  Rows that repeat a doc_id count as copies and
    carry the same flags.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    keyed = stored(digests.withColumn("hash", F.xxhash64("text_sha256")), "exact-keys")
    return look_up(keyed, *build_index(keyed, bucket_entries)).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, if doc_id is unique and never null.

    Rows without a doc_id are dropped, and of rows that share one at most one stays, even if their texts differ.
    """
    kept = exact_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group the corpus's documents by equal text and mark the one of each group that stays."""
    return exact_groups(spark.read.parquet(f"{base}/documents.parquet"))
