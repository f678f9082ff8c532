"""Key jobs over the workset: scans, ranges, paging, ordering, gaps and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions.tuples import key_range_filter as _range_filter, tuple_gt
from keystride.jobs._common import KEYS, work
from keystride.operators import keys as K

START = (1000100, 10)
END = (1000400, 20)


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows per distinct (ordinal1, ordinal2), NULL ordinal2 forming its own key."""
    return K.distinct_keys(work(spark, base), KEYS)


def key_range_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows with (1000100, 10) < key <= (1000400, 20); the predicate reaches the scan."""
    return _range_filter(work(spark, base), KEYS, START, END).select(*KEYS, "weight", "arrived_ts")


def tuple_compare(spark: SparkSession, base: str) -> DataFrame:
    """Greater-than and greater-or-equal of (ordinal1, ordinal2, region) against a literal."""
    t = (1000100, 10, "north")
    cols = ["ordinal1", "ordinal2", "region"]
    return work(spark, base).select(*cols, tuple_gt(cols, t).alias("gt"), tuple_gt(cols, t, or_equal=True).alias("ge"))


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """Greatest complete key that arrived on each calendar day."""
    return K.high_water_mark(work(spark, base), KEYS, [F.to_date("arrived_ts").alias("arrival_date")])


def keyset_page(spark: SparkSession, base: str) -> DataFrame:
    """The 1000 distinct keys after (777, 5), ascending."""
    return K.keyset_page(work(spark, base), KEYS, (777, 5), None, 1000).select(
        F.col("page_pos").cast("int"), *KEYS)


def order_by_spec(spark: SparkSession, base: str) -> DataFrame:
    """Rank of every row under region DESC, ordinal1 ASC, score DESC (flags [1, 0, NULL],
    default descending)."""
    cols = ["region", "ordinal1", "score"]
    order = K.order_by_spec(cols, [1, 0, None], default_desc=True)
    return K.rank_rows(work(spark, base).select(*cols), order, cols, "pos")


def key_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of integers missing between present ordinal1 values."""
    return K.key_gaps(work(spark, base), "ordinal1")


def select_existing(spark: SparkSession, base: str) -> DataFrame:
    """Requested columns that exist, in request order."""
    return K.select_existing(work(spark, base), ["region", "ordinal_9", "ordinal1", "weight", "ordinal1"])


def select_aliased(spark: SparkSession, base: str) -> DataFrame:
    """ordinal1 * ordinal2 AS product, weight, score AS measure."""
    return K.select_aliased(work(spark, base), ["ordinal1 * ordinal2", "weight", "score"],
                            ["product", None, "measure"])


# Reference SQL (DuckDB dialect, tables as views) stating what the jobs above return.
KEY_ROW_COUNTS_SQL = """
SELECT ordinal1, ordinal2, count(*) AS row_count FROM work_item GROUP BY ordinal1, ordinal2
"""

KEY_RANGE_ROWS_SQL = """
SELECT ordinal1, ordinal2, weight, arrived_ts FROM work_item
WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL
  AND ((ordinal1 > 1000100) OR (ordinal1 = 1000100 AND ordinal2 > 10))
  AND ((ordinal1 < 1000400) OR (ordinal1 = 1000400 AND ordinal2 <= 20))
"""

TUPLE_FLAGS_SQL = """
SELECT ordinal1, ordinal2, region,
  (ordinal1 > 1000100) OR (ordinal1 = 1000100 AND ordinal2 > 10)
    OR (ordinal1 = 1000100 AND ordinal2 = 10 AND region > 'north') AS gt,
  (ordinal1 > 1000100) OR (ordinal1 = 1000100 AND ordinal2 > 10)
    OR (ordinal1 = 1000100 AND ordinal2 = 10 AND region >= 'north') AS ge
FROM work_item
"""

DAILY_HIGH_KEYS_SQL = """
SELECT CAST(arrived_ts AS DATE) AS arrival_date,
  max_by(ordinal1, (ordinal1, ordinal2)) AS max_ordinal1, max_by(ordinal2, (ordinal1, ordinal2)) AS max_ordinal2,
  '[' || max_by(ordinal1, (ordinal1, ordinal2)) || ',' || max_by(ordinal2, (ordinal1, ordinal2)) || ']' AS key_tuple
FROM work_item WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL GROUP BY 1
"""

KEY_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal1, ordinal2) AS INTEGER) AS page_pos, ordinal1, ordinal2
FROM (SELECT DISTINCT ordinal1, ordinal2 FROM work_item
      WHERE ordinal1 IS NOT NULL AND ordinal2 IS NOT NULL
        AND (ordinal1 > 777 OR (ordinal1 = 777 AND ordinal2 > 5)))
ORDER BY ordinal1, ordinal2 LIMIT 1000
"""

SORT_SPEC_RANKS_SQL = """
SELECT rank() OVER (ORDER BY region DESC NULLS LAST, ordinal1 ASC NULLS FIRST, score DESC NULLS LAST) AS pos,
  region, ordinal1, score FROM work_item
"""

FIRST_KEY_GAPS_SQL = """
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS gap_size FROM (
  SELECT ordinal1 AS a, lead(ordinal1) OVER (ORDER BY ordinal1) AS b
  FROM (SELECT DISTINCT ordinal1 FROM work_item WHERE ordinal1 IS NOT NULL)) WHERE b > a + 1
"""

EXISTING_COLUMNS_SQL = "SELECT region, ordinal1, weight FROM work_item"

ALIASED_COLUMNS_SQL = "SELECT ordinal1 * ordinal2 AS product, weight, score AS measure FROM work_item"
