"""URL filtering against a memory-mapped, sorted array of rule digests.

Spark sorts the rules by their 64-bit xxHash into one Arrow file, which each executor fetches once
and all its workers memory-map. A batch of URLs is looked up by vectorised binary search, and
every hit is verified against the stored string, so a hash collision never changes a verdict.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, lit, xxhash64

from ledgerlift.functions.literals import literal, is_in
from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.runtime import new_temp_folder, materialize
from ledgerlift.sources import filesystem

VERDICTS = ("allow", "block")
MAX_INDEX_BYTES = 256 * 2**20

_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")

# The seed of Spark's xxhash64, and the per-entry overhead in bytes, excluding strings and lists.
_SPARK_HASH_SEED = 42
_ENTRY_BYTES = 32


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to rows with a ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest host plus path takes
    precedence; ties go to the longer host, and block overrides allow for the same rule. Hosts are
    compared with A-Z lower-cased and keep any port. Rules without a host or verdict are ignored,
    and a null path is treated as empty. If no rule matches, ``rule`` is null and ``default`` applies.

    A null or empty URL, or one without ``://``, has an empty host and path. Rows are evaluated
    independently, with no limit on URL length. Other columns pass through unless their name
    collides with one of the four new columns, and empty input gives an empty result.

    Pages are not shuffled unless the rules exceed ``max_index_bytes``. The index is then too large
    to distribute to every executor, so the same result is computed with joins.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, {i}), '')" for i in (1, 2)
    )
    parsed = pages_df.drop("host", "path", "rule", "verdict").selectExpr(
        "*", f"{_ascii_lower(host)} AS host", f"{path} AS path"
    )
    entries = materialize(_entries(rules_df))
    entry_bytes = f"{_ENTRY_BYTES} + octet_length(key) + 4 * size(path_lengths)"
    index_bytes, longest_key = entries.selectExpr(
        f"sum({entry_bytes})", "max(length(key))"
    ).first()
    match_rules = (
        _match_in_index if (index_bytes or 0) <= max_index_bytes else _match_by_join
    )
    return match_rules(parsed, entries, longest_key or 0).withColumns(
        {"rule": col("rule.key"), "verdict": coalesce("rule.verdict", lit(default))}
    )


class DigestIndex:
    """Entries sorted by ``digest``: one per rule, and one per host with its rules' path lengths."""

    def __init__(self, entries: pa.RecordBatch, longest_key: int):
        self._entries = entries
        self._longest_key = longest_key
        self._digests = entries["digest"].to_numpy()

    @staticmethod
    def digest(keys: Sequence[str]) -> np.ndarray:
        """Hash the keys to the same values as Spark's ``xxhash64``."""
        digests = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys
        )
        return np.fromiter(digests, np.uint64, len(keys)).view(np.int64)

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """Return the entry index of each key, or -1 if it is absent."""
        digests = self.digest(keys)
        lookup_keys = pa.array(keys, pa.string())
        entry_indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self._digests, digests)
        while len(pending):
            hit = positions < len(self._digests)
            hit[hit] = self._digests[positions[hit]] == digests[pending[hit]]
            pending, positions = pending[hit], positions[hit]
            is_match = np.asarray(
                pc.equal(
                    self._entries["key"].take(positions), lookup_keys.take(pending)
                )
            )
            entry_indices[pending[is_match]] = positions[is_match]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
        return entry_indices

    def match(self, hosts: Sequence[str], paths: Sequence[str]) -> pa.StructArray:
        """Return the ``key`` and ``verdict`` of the best matching rule for each URL, or nulls."""
        candidates = self._rule_shapes(set(hosts))
        probes = [
            (row, domain + path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths))
            for domain, length in candidates[host]
            if length <= len(path)
        ]
        entry_indices = self.find([key for _, key in probes])
        matched_rows = np.array([row for row, _ in probes], np.int64)[
            entry_indices >= 0
        ]
        matched_rows, first_hits = np.unique(matched_rows, return_index=True)
        rule_indices = np.full(len(hosts), -1)
        rule_indices[matched_rows] = entry_indices[entry_indices >= 0][first_hits]
        rules = self._entries.select(["key", "verdict"])
        return rules.take(
            pa.array(rule_indices, mask=rule_indices < 0)
        ).to_struct_array()

    def _rule_shapes(self, hosts: set[str]) -> dict[str, list[tuple[str, int]]]:
        """Return each host's candidate (domain, path length) pairs, highest precedence first."""
        probes = [(host, domain) for host in hosts for domain in self._domains(host)]
        entry_indices = self.find([domain for _, domain in probes])
        path_lengths = (
            self._entries["path_lengths"]
            .take(pa.array(entry_indices, mask=entry_indices < 0))
            .to_pylist()
        )
        candidates = {host: [] for host in hosts}
        for (host, domain), lengths in zip(probes, path_lengths):
            candidates[host] += [(domain, length) for length in lengths or ()]
        for host_candidates in candidates.values():
            host_candidates.sort(
                key=lambda pair: (len(pair[0]) + pair[1], len(pair[0])), reverse=True
            )
        return candidates

    def _domains(self, host: str) -> list[str]:
        labels = host[-self._longest_key - 1 :].split(".")
        return [".".join(labels[start:]) for start in range(len(labels))]


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _entries(rules_df: DataFrame) -> DataFrame:
    rules_df = rules_df.filter("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    is_valid = (
        f"{is_in('verdict', VERDICTS)} AND instr(host, '/') = 0 AND path RLIKE '^(/|$)'"
    )
    verdict = (
        f"IF({is_valid}, verdict, raise_error('malformed URL rule: ' || host || path))"
    )
    verdicts_df = rules_df.selectExpr("host || path AS key", f"{verdict} AS verdict")
    hosts_df = rules_df.selectExpr("host AS key", "length(path) AS path_length")
    return (
        verdicts_df.unionByName(hosts_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", xxhash64("key"))
    )


def _match_in_index(
    parsed: DataFrame, entries: DataFrame, longest_key: int
) -> DataFrame:
    file_name = _distribute_index(entries)

    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        reader = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name)))
        index = DigestIndex(reader.get_batch(0), longest_key)
        for hosts, paths in batches:
            yield index.match(hosts.to_pylist(), paths.to_pylist())

    match_udf = arrow_udf(match_batches, "struct<key: string, verdict: string>")
    return parsed.withColumn("rule", match_udf("host", "path"))


def _distribute_index(entries: DataFrame) -> str:
    """Write the sorted entries to shared storage for executors to fetch; return the file name."""
    spark = entries.sparkSession
    table = entries.orderBy("digest").toArrow()
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(batch)
    path = f"{new_temp_folder(spark, 'url-rules')}.arrow"
    filesystem.create(spark, path, memoryview(sink.getvalue()))
    spark.sparkContext.addFile(filesystem.glob(spark, path)[0])
    return path.rpartition("/")[2]


def _match_by_join(
    parsed: DataFrame, entries: DataFrame, longest_key: int
) -> DataFrame:
    host_suffix = f"right(host, {longest_key + 1})"
    domains = f"transform(split({host_suffix}, '[.]'), (label, i) -> substring_index({host_suffix}, '.', -1 - i))"
    urls_df = materialize(parsed.select("host", "path").distinct())
    domains_df = urls_df.selectExpr("*", f"explode({domains}) AS key")
    probes_df = (
        skew_safe_join(
            domains_df, entries.select("key", "path_lengths"), ["key"], "inner"
        )
        .selectExpr(
            "host", "path", "key AS domain", "explode(path_lengths) AS path_length"
        )
        .withColumn("key", F.expr("domain || left(path, path_length)"))
    )
    best_rule = (
        "max_by(struct(key, verdict), struct(length(key), length(domain))) AS rule"
    )
    matches_df = skew_safe_join(
        probes_df, entries.filter("verdict IS NOT NULL"), ["key"], "inner"
    )
    best_matches_df = materialize(
        matches_df.groupBy("host", "path").agg(F.expr(best_rule))
    )
    return skew_safe_join(parsed, best_matches_df, ["host", "path"], "left")
