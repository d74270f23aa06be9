"""URL allowlists and blocklists, indexed as a sorted array of 64-bit digests.

Spark hashes and sorts the rules, and the executors write them as uncompressed Arrow shards. Each
node fetches the shards once and its workers memory-map them, so millions of rules use page cache
rather than heap. Each batch of URLs is looked up by vectorised binary search, first by host suffix
and then by the path prefixes that those hosts have rules for. Every hit is verified against the
stored key, so hash collisions never change a verdict. The pages are not shuffled.

If the measured index size is too large to distribute to every node, the rules stay in a DataFrame
and the distinct URLs are joined to it instead, producing the same verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from procure_spark.llm.arrays import to_struct_array, expand_ranges
from procure_spark.llm.workers import (
    batch_udf,
    create_file,
    folder_uri,
    new_shared_folder,
    prepare_workers,
)
from procure_spark.operators.skew import lookup
from procure_spark.session import materialize, unique_name

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 128 << 20
MAX_INDEX_BYTES = 16 << 30

_SPARK_SEED = 42
_ENTRY_BYTES = 24
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Key suffix for per-host entries, which list the path lengths of that host's rules.
_HOST_MARKER = "?"


class Shard(NamedTuple):
    """An index file distributed to every executor, with its digest range."""

    name: str
    lowest: int
    highest: int


@dataclass(frozen=True)
class RuleIndex:
    """Materialized rule ``entries``, their ``shards`` (if distributed) and key hashing settings."""

    entries: DataFrame
    shards: tuple[Shard, ...] | None
    longest_host: int
    digest_mask: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        digest_bits: int = 64,
        max_index_bytes: int = MAX_INDEX_BYTES,
    ) -> RuleIndex:
        """Build an index from rules with ``host``, ``path`` and ``verdict`` (allow or block).

        A null path matches every path. Rules that lack a host or a valid verdict, or that cannot
        match any URL, are ignored. If duplicate rules conflict, block takes precedence. Lowering
        ``digest_bits`` only adds collisions. No executor receives more than ``max_index_bytes``.
        """
        spark = rules.sparkSession
        prepare_workers(spark)
        mask = -1 << (64 - digest_bits)
        digest = xxhash64("key").bitwiseAND(mask)
        entries = materialize(_build_index_entries(rules).withColumn("digest", digest))
        index_bytes, longest_host = entries.agg(
            coalesce(F.sum(octet_length("key") + _ENTRY_BYTES), lit(0)),
            F.max(
                when(col("path_lengths").isNotNull(), length("key") - len(_HOST_MARKER))
            ),
        ).first()
        if index_bytes > max_index_bytes:
            return cls(entries, None, longest_host or 0, mask)
        folder = folder_uri(spark, new_shared_folder(spark, "url_rules"))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                name = f"{unique_name('url_rules')}.arrow"
                shard = pa.concat_batches(buffered)
                with create_file(f"{folder}/{name}") as stream:
                    with pa.ipc.new_file(stream, shard.schema) as writer:
                        writer.write(shard)
                digests = shard["digest"]
                yield pa.record_batch(
                    [[name], digests[:1], digests[-1:]], list(Shard._fields)
                )

        partitioned = entries.repartitionByRange(
            index_bytes // shard_bytes + 1, "digest"
        )
        shard_metadata = partitioned.sortWithinPartitions("digest").mapInArrow(
            write_shard, "name string, lowest bigint, highest bigint"
        )
        shards = tuple(Shard(*row) for row in shard_metadata.collect())
        for shard in shards:
            spark.sparkContext.addFile(f"{folder}/{shard.name}")
        return cls(entries, shards, longest_host or 0, mask)

    def with_best_rule(self, urls: DataFrame) -> DataFrame:
        """Add a ``best`` struct (``rule``, ``blocks``): the best match for each host and path."""
        if self.shards is None:
            return lookup(urls, self._joined(urls), ["host", "path"])
        search = _ShardSearch(self.shards, self.longest_host, self.digest_mask)

        def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return search.best_rules(hosts, paths)

        best_match = batch_udf(match_rules, "rule string, blocks boolean")(
            "host", "path"
        )
        return urls.withColumn("best", best_match)

    def _joined(self, urls: DataFrame) -> DataFrame:
        """Compute ``best`` for each distinct host and path that matches a rule.

        Uses skew-aware joins because common suffixes are hot keys.
        """
        host_tail = right("host", lit(self.longest_host + 1))
        suffix = call_function("substring_index", host_tail, lit("."), -col("labels"))
        suffixes = (
            materialize(urls.select("host", "path").distinct())
            .withColumn(
                "labels", explode(sequence(lit(1), size(split(host_tail, r"\."))))
            )
            .select("host", "path", suffix.alias("suffix"))
            .withColumn("key", concat("suffix", lit(_HOST_MARKER)))
        )
        candidates = materialize(
            lookup(
                suffixes, self.entries.select("key", "path_lengths"), ["key"], "inner"
            )
            .select("host", "path", "suffix", explode("path_lengths").alias("length"))
            .filter(col("length") <= length("path"))
            .withColumn("key", concat("suffix", left("path", "length")))
        )
        matches = lookup(
            candidates, self.entries.select("key", "blocks"), ["key"], "inner"
        )
        ranked = struct(
            length("key"), length("suffix"), col("key").alias("rule"), "blocks"
        )
        return matches.groupBy("host", "path").agg(F.max(ranked).alias("best"))


@dataclass(frozen=True)
class _ShardSearch:
    """Worker-side state for looking up rules in the shards."""

    shards: tuple[Shard, ...]
    longest_host: int
    digest_mask: int

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the best matching ``rule`` and its ``blocks`` flag for each URL in a batch."""
        suffixes = [
            (row, suffix)
            for row, host in enumerate(hosts.to_pylist())
            for suffix in _domain_suffixes(host, self.longest_host)
        ]
        url_paths, candidates = paths.to_pylist(), []
        host_keys = [suffix + _HOST_MARKER for _, suffix in suffixes]
        for idx, lengths in self._find(host_keys, "path_lengths"):
            row, suffix = suffixes[idx]
            path = url_paths[row]
            candidates += [
                (row, suffix, suffix + path[:n]) for n in lengths if n <= len(path)
            ]

        best_matches = [(0, 0, None, None)] * len(hosts)
        for idx, blocks in self._find([rule for _, _, rule in candidates], "blocks"):
            row, suffix, rule = candidates[idx]
            best_matches[row] = max(
                best_matches[row], (len(rule), len(suffix), rule, blocks)
            )
        return to_struct_array(
            rule=pa.array([match[2] for match in best_matches], pa.string()),
            blocks=pa.array([match[3] for match in best_matches], pa.bool_()),
        )

    def _find(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield the position in ``keys`` and the ``column`` value of each key found in a shard."""
        hashes = map(xxh64_intdigest, map(str.encode, keys), repeat(_SPARK_SEED))
        digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) & self.digest_mask
        )
        query_keys = pa.array(keys, pa.string())
        sort_order = np.argsort(digests)
        digests = digests[sort_order]
        for name, lowest, highest in self.shards:
            shard_slice = slice(
                digests.searchsorted(lowest), digests.searchsorted(highest, "right")
            )
            if shard_slice.start == shard_slice.stop:
                continue
            with pa.memory_map(SparkFiles.get(name)) as mapped:
                shard = pa.ipc.open_file(mapped).get_batch(0)
                shard_digests = shard["digest"].to_numpy()
                probe_idx, entry_idx = expand_ranges(
                    shard_digests.searchsorted(digests[shard_slice]),
                    shard_digests.searchsorted(digests[shard_slice], "right"),
                )
                key_idx = sort_order[shard_slice][probe_idx]
                is_match = np.asarray(
                    pc.equal(shard["key"].take(entry_idx), query_keys.take(key_idx)),
                    bool,
                )
                yield from zip(
                    key_idx[is_match].tolist(),
                    shard[column].take(entry_idx[is_match]).to_pylist(),
                )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each row.

    The host follows the first ``://`` and has A-Z lowercased; the path ends at ``?`` or ``#``.
    Both are empty if ``url`` is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Duplicate rows, null ids and URLs of any length are classified as usual. Other columns are
    ignored, and empty input gives no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}, not {default!r}")
    prepare_workers(pages.sparkSession)
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    is_blocked = coalesce("best.blocks", lit(default == BLOCK))
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return index.with_best_rule(parsed_urls).select(
        *parsed_urls.columns, "best.rule", verdict
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one ``key`` per rule (with ``blocks``) and one per host (with ``path_lengths``)."""
    valid_rules = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower("host"), coalesce("path", lit("")), col("verdict") == BLOCK
        )
        .toDF("host", "path", "blocks")
        .filter(
            col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/[^?#]*)?\z")
        )
    )
    by_rule = valid_rules.groupBy(concat("host", "path").alias("key"))
    by_host = valid_rules.groupBy(concat("host", lit(_HOST_MARKER)).alias("key"))
    return by_rule.agg(F.max("blocks").alias("blocks")).unionByName(
        by_host.agg(collect_set(length("path")).alias("path_lengths")),
        allowMissingColumns=True,
    )


def _domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length`` characters."""
    if len(host) <= max_length:
        yield host
    dot = host.find(".", max(len(host) - max_length - 1, 0))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(".", dot + 1)
