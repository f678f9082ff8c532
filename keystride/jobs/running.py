"""Running functions over the readings: arg-max, counters, finals and reset segments.

Rows with the same ``reading_id`` are copies and count once; every series is
taken in ``(seq, reading_id)`` order.  Series are split into buckets of
``BUCKET_SEQ`` sequence numbers so a hot series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.functions import running as R
from keystride.functions.running import segmented_scan
from keystride.sources.tables import read_table

ORDER = ["seq", "reading_id"]
BY = ["series_id"]
BUCKET_SEQ = 65536


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reading").dropDuplicates(["reading_id"])


def _bucket():
    return F.floor(F.col("seq") / F.lit(BUCKET_SEQ))


def _amax(spark, base, cmp, payload):
    out = R.assoc_max(readings(spark, base), cmp, payload, ORDER, BY, bucket=_bucket())
    return out.select("reading_id", "series_id", "result")


def amax_int_int(spark: SparkSession, base: str) -> DataFrame:
    """Integer payload of the highest integer compare value since the last reset."""
    return _amax(spark, base, "cmp_int", "payload_int")


def amax_int_json(spark: SparkSession, base: str) -> DataFrame:
    """JSON payload of the highest integer compare value since the last reset."""
    return _amax(spark, base, "cmp_int", "payload_json")


def amax_dbl_int(spark: SparkSession, base: str) -> DataFrame:
    """Integer payload of the highest double compare value since the last reset."""
    return _amax(spark, base, "cmp_dbl", "payload_int")


def amax_dbl_json(spark: SparkSession, base: str) -> DataFrame:
    """JSON payload of the highest double compare value since the last reset."""
    return _amax(spark, base, "cmp_dbl", "payload_json")


def amax_ts_int(spark: SparkSession, base: str) -> DataFrame:
    """Integer payload of the latest timestamp compare value since the last reset."""
    return _amax(spark, base, "cmp_ts", "payload_int")


def amax_ts_json(spark: SparkSession, base: str) -> DataFrame:
    """JSON payload of the latest timestamp compare value since the last reset."""
    return _amax(spark, base, "cmp_ts", "payload_json")


def running_counter(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of increments, reset to zero by a NULL increment."""
    out = R.running_counter(readings(spark, base), "increment", ORDER, BY, bucket=_bucket())
    return out.select("reading_id", "series_id", "result")


def assoc_max_final(spark: SparkSession, base: str) -> DataFrame:
    """Final running integer arg-max per series and the seq of its last reset."""
    out = R.assoc_max_final(readings(spark, base), "cmp_int", "payload_int", ORDER, BY)
    return out.select("series_id", "result", F.col("last_reset").alias("last_reset_seq"))


def counter_final(spark: SparkSession, base: str) -> DataFrame:
    """Final counter per series, its number of resets and of distinct readings."""
    return R.counter_final(readings(spark, base), "increment", ORDER, BY)


def reset_segments(spark: SparkSession, base: str) -> DataFrame:
    """Per series and segment (resets seen so far): rows, seq span, max compare, payload sum."""
    r = readings(spark, base)
    seg = segmented_scan(r, F.col("cmp_int").isNull().cast("bigint"), F.lit(False), ORDER, BY, "sum",
                         bucket=_bucket(), out="segment")
    return seg.groupBy("series_id", "segment").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max("cmp_int").alias("max_cmp"), F.sum("payload_int").alias("payload_sum"))


# Reference SQL (DuckDB dialect).  NULL compare values are replaced by the type's
# lowest value inside the ordering struct, since only rows of one segment meet.
def _amax_sql(cmp: str, payload: str, lowest: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
s AS (SELECT *, sum(CASE WHEN {cmp} IS NULL THEN 1 ELSE 0 END)
        OVER (PARTITION BY series_id ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING) AS seg FROM d)
SELECT reading_id, series_id,
  (max({{'c': coalesce({cmp}, {lowest}), 's': seq, 'r': reading_id, 'p': {payload}}})
    OVER (PARTITION BY series_id, seg ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING)).p AS result
FROM s
"""


ARGMAX_INT_INT_SQL = _amax_sql("cmp_int", "payload_int", "-9223372036854775808")
ARGMAX_INT_JSON_SQL = _amax_sql("cmp_int", "payload_json", "-9223372036854775808")
ARGMAX_DBL_INT_SQL = _amax_sql("cmp_dbl", "payload_int", "'-inf'::DOUBLE")
ARGMAX_DBL_JSON_SQL = _amax_sql("cmp_dbl", "payload_json", "'-inf'::DOUBLE")
ARGMAX_TS_INT_SQL = _amax_sql("cmp_ts", "payload_int", "TIMESTAMP '0001-01-01'")
ARGMAX_TS_JSON_SQL = _amax_sql("cmp_ts", "payload_json", "TIMESTAMP '0001-01-01'")

COUNTER_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
s AS (SELECT *, sum(CASE WHEN increment IS NULL THEN 1 ELSE 0 END)
        OVER (PARTITION BY series_id ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING) AS seg FROM d)
SELECT reading_id, series_id, CAST(sum(coalesce(increment, 0))
  OVER (PARTITION BY series_id, seg ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS result FROM s
"""

COUNTER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
l AS (SELECT series_id, max((seq, reading_id)) FILTER (WHERE increment IS NULL) AS lr FROM d GROUP BY series_id)
SELECT d.series_id, CAST(coalesce(sum(increment) FILTER (WHERE l.lr IS NULL OR (seq, reading_id) > l.lr), 0) AS BIGINT) AS total,
  count(*) FILTER (WHERE increment IS NULL) AS resets, count(*) AS rows
FROM d JOIN l USING (series_id) GROUP BY d.series_id
"""

ARGMAX_FINAL_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
l AS (SELECT series_id, max((seq, reading_id)) FILTER (WHERE cmp_int IS NULL) AS lr,
             max(seq) FILTER (WHERE cmp_int IS NULL) AS last_reset_seq FROM d GROUP BY series_id)
SELECT d.series_id, max({'c': coalesce(cmp_int, -9223372036854775808), 's': seq, 'r': reading_id, 'p': payload_int}).p AS result,
  any_value(l.last_reset_seq) AS last_reset_seq
FROM d JOIN l USING (series_id) WHERE l.lr IS NULL OR (seq, reading_id) >= l.lr GROUP BY d.series_id
"""

SEGMENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM reading),
s AS (SELECT *, sum(CASE WHEN cmp_int IS NULL THEN 1 ELSE 0 END)
        OVER (PARTITION BY series_id ORDER BY seq, reading_id ROWS UNBOUNDED PRECEDING) AS segment FROM d)
SELECT series_id, CAST(segment AS BIGINT) AS segment, count(*) AS rows, min(seq) AS first_seq, max(seq) AS last_seq,
  max(cmp_int) AS max_cmp, CAST(sum(payload_int) AS BIGINT) AS payload_sum
FROM s GROUP BY series_id, segment
"""
