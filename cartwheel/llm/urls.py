"""Allow and block URLs by host and path rules, with a sort-merge range join.

A host written backwards (``org,example,blog,``) starts with the keys of all
domains above it, so a rule's host is an interval of sorted keys that holds
exactly the host and its subdomains, and intervals are nested or apart. URLs and
rules are dealt out by ranges of keys and swept in order; a stack holds the
rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import hash_sample

#: Sorts after every key that continues the one before it.
_AFTER = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """A host's labels from the last to the first, each with a slash, which no host can hold."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


class OpenRules:
    """The rules whose host interval is open at the current key, outermost first."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def _close(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        """Add a rule; of two equal ones, a blocking rule holds."""
        self._close(key)
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, {}))
        rules = self._stack[-1][1]
        if path not in rules or verdict == "block":
            rules[path] = (rule, verdict)

    def longest(self, key: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits a URL, and its verdict; of equally long ones, that of the longer host."""
        self._close(key)
        best = None
        for _, rules in self._stack:
            lengths = range(len(path), -1, -1) if len(rules) > len(path) else sorted({len(p) for p in rules}, reverse=True)
            for n in lengths:
                if n <= len(path) and (found := rules.get(path[:n])):
                    if best is None or len(found[0]) >= len(best[0]):
                        best = found
                    break
        return best


def _bounds(keys: DataFrame, parts: int, each: int = 40) -> list[str]:
    """``parts`` - 1 keys that split the table evenly, from ``each`` sampled keys a part."""
    drawn = hash_sample(keys.select("id", "key"), F.struct("id", "key"), parts * each).collect()
    ordered = sorted(r.key for r in drawn)
    return [ordered[len(ordered) * i // parts] for i in range(1, parts)] if ordered else []


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id") -> DataFrame:
    """Verdict of the longest rule that fits each URL.

    ``rules`` has ``rule`` (host and path in one, like ``example.org/es/``) and
    ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Returns the id,
    ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` (then
    ``default``) for every row of ``pages``.

    A NULL URL, or one without ``://``, has an empty host and path and fits no
    rule. NULL rules are ignored. Repeated rows are judged each; an empty table
    gives no rows. A host with a large share of all rows is spread over as many
    tasks as its share, and rules are copied to every range that they reach into.
    """
    spark = pages.sparkSession
    urls = pages.select(
        F.col(id_column).cast("long").alias("id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("key", host_key(F.col("host")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(urls, parts)

    def part(keys: pa.Array, salts: pa.Array) -> pa.Array:
        """A key that is a bound several times over may go to any part between them."""
        out = []
        for key, salt in zip(keys.to_pylist(), salts.to_pylist()):
            low, high = bisect_left(bounds, key), bisect_right(bounds, key)
            out.append(low + salt % (high - low + 1))
        return pa.array(out, type=pa.int32())

    def reach(keys: pa.Array) -> pa.Array:
        return pa.array(
            [list(range(bisect_left(bounds, k), bisect_right(bounds, k + _AFTER) + 1)) for k in keys.to_pylist()],
            type=pa.list_(pa.int32()),
        )

    named = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select(
        F.lit(None).cast("long").alias("id"),
        F.lower(F.substring_index("rule", "/", 1)).alias("host"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("path"),
        "rule",
        "verdict",
    )
    named = named.withColumn("key", host_key(F.col("host"))).withColumn(
        "part", F.explode(F.arrow_udf(reach, "array<int>")("key"))
    )
    events = urls.withColumns(
        {
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(None).cast("string"),
            "part": F.arrow_udf(part, "int")("key", F.xxhash64("id", "path")),
        }
    ).unionByName(named)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active = OpenRules()
        for batch in batches:
            out: list[tuple] = []
            for key, row, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if verdict is not None:
                    active.open(key, path, rule, verdict)
                else:
                    out.append((row, host, path, *(active.longest(key, path) or (None, default))))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64()] + [pa.string()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["id", "host", "path", "rule", "verdict"]
            )

    return (
        events.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("key", F.col("verdict").isNull(), "path")
        .select("key", "id", "host", "path", "rule", "verdict")
        .mapInArrow(sweep, "id long, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", id_column)
    )
