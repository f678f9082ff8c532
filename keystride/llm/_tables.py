"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystride.session import new_run_dir

SPACE = r"\x20\x09-\x0D"
#: Keys with the most rows that are joined apart from the others.
HOT_KEYS = 1_000
#: Parquet settings for rows of many megabytes: small row groups, checked after every row.
LARGE_ROWS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back, so that a lost executor
    costs at most the tasks it was running and several readers see the same rows.

    With ``large_rows`` the writer looks at its size after each row, not after the first hundred, and readers
    get few rows at a time, so rows of many megabytes don't pile up in a task."""
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, table: DataFrame, on: list[str], weight: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which holds each key once and in ``weight`` how many rows there are of it.

    The keys with the most rows are broadcast, at most :data:`HOT_KEYS` of them, so their rows stay where they are.  Any
    other key has at most one in ``HOT_KEYS`` of all rows, and so no task of the shuffled join gets many
    from a single key.  ``how`` is inner or left_semi."""
    # the keys break ties, so that both uses see the same hot ones
    hot = F.broadcast(table.where(F.col(weight) > 1).orderBy(F.desc(weight), *on).limit(HOT_KEYS))
    near = rows.join(hot.drop(weight), on, how)
    return near.unionByName(rows.join(hot.select(*on), on, "left_anti").join(table.drop(weight), on, how))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    # a word starts where a non-space follows the start of the text or a space
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
