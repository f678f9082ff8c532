"""Judge URLs by host and path rules held in a Bloom filter cascade.

A rule is a host with a path, such as ``example.net/en/``.  It fits its host and all
subdomains when the URL's path starts with the rule's.  The keys a URL may match are
its host's suffixes joined with the leading parts of its path.  The first filter of
the cascade encodes the rules' keys; the second encodes the keys of the corpus that
the first lets through by mistake; the third encodes the rule keys that the second
lets through by mistake, and so on until a level makes no mistake.  As the levels are
built over every key that occurs, walking them answers membership exactly, and a scan
of the URLs needs no join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystride.llm._tables import stored

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Rules of one cascade; a longer list is split over several, since filters are part of the query plan.
CASCADE_RULES = 1 << 22


@dataclass(frozen=True)
class Level:
    bits: bytes
    size: int
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        """Whether every bit of ``key`` is set."""
        table = F.lit(bytearray(self.bits))
        found = F.lit(True)
        for at in _bit_positions(key, self.size, self.hashes, self.seed):
            byte = F.conv(F.hex(F.substring(table, (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            found = found & (F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1)
        return found


def _bit_positions(key: Column, size: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(size)) for i in range(hashes)]


def _build_level(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    hashes = max(1, round(-math.log2(rate)))
    size = 8 * math.ceil(max(64, count * hashes / math.log(2)) / 8)
    at = keys.select(F.explode(F.array(*_bit_positions(F.col("key"), size, hashes, seed))).alias("at"))
    mask = F.pow(F.lit(2), F.pmod("at", F.lit(8))).cast("int")
    table = bytearray(size // 8)
    # at most size / 8 rows, whatever the number of keys
    for row in at.groupBy(F.shiftright("at", 3).alias("byte")).agg(F.bit_or(mask).alias("mask")).toLocalIterator():
        table[row["byte"]] = row["mask"]
    return Level(bytes(table), size, hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell ``listed`` keys from all other keys of ``universe`` without error.

    Both tables have one column ``key``.  A level that is still wrong for some keys is followed by
    one that encodes just those.
    """
    inside = listed.where("key IS NOT NULL").distinct()
    outside = stored(universe.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti"), "url-keys")
    levels: list[Level] = []
    members, others = inside, outside
    members_count, others_count = members.count(), others.count()
    while members_count:
        # the first rate makes the next level about as large as this one
        rate = min(0.5, max(2.0 ** -30, members_count / max(1, others_count) / math.sqrt(2))) if not levels else 0.5
        level = _build_level(members, members_count, rate, len(levels))
        levels.append(level)
        wrong = stored(others.where(level.holds(F.col("key"))), f"url-level-{len(levels)}")
        members, others = wrong, members
        members_count, others_count = wrong.count(), members_count
    return levels


def in_cascade(levels: Sequence[Level], key: Column) -> Column:
    """Exact membership for every key the cascade was built over."""
    verdict = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        verdict = F.when(levels[i].holds(key), verdict).otherwise(F.lit(i % 2 == 1))
    return verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule text that could fit, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(suffixes, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.transform(F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))), lambda s: s["k"])


def _listed_keys(keys: Column, levels: Sequence[Level], verdict: str, own: Callable[[Column], Column]) -> Column:
    return F.transform(F.filter(keys, lambda k: own(k) & in_cascade(levels, k)),
                       lambda k: F.struct((-F.length(k)).alias("n"), k.alias("rule"), F.lit(verdict).alias("verdict")))


def _is_in_part(key: Column, part: int, parts: int) -> Column:
    return F.lit(True) if parts == 1 else F.pmod(F.xxhash64(key), F.lit(parts)) == part


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    Of the rules that fit, the longest wins; ``rule`` is null where none fits and the verdict is then
    ``default``, since the URL is on no list.  A null URL, or one without ``://``, has empty host and path.
    Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    lengths = sorted({len(r) - r.index("/") for r, _ in rules}, reverse=True)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("keys").alias("key"))
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    found = []
    for verdict in sorted({v for _, v in rules}):
        texts = [r for r, v in rules if v == verdict]
        listed = spark.range(1).select(F.explode(F.array(*map(F.lit, texts))).alias("key"))
        parts = -(-len(texts) // CASCADE_RULES)
        for part in range(parts):
            # every key has one cascade that knows it
            own = partial(_is_in_part, part=part, parts=parts)
            cascade = build_cascade(listed.where(own(F.col("key"))), universe.where(own(F.col("key"))))
            found.append(_listed_keys(F.col("keys"), cascade, verdict, own))
    if found:
        fits = F.get(F.array_sort(F.concat(*found)), 0)
    judged = keyed.withColumn("_fit", fits)
    return judged.select("page_id", "host", "path", F.col("_fit")["rule"].alias("rule"),
                         F.coalesce(F.col("_fit")["verdict"], F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the URL of every page by the standing host and path rules."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url"))
