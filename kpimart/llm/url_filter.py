"""URL filtering against a sorted index of 64-bit rule hashes, memory-mapped on the executors.

Rules are partitioned and sorted by their xxHash and written as Arrow files by Spark tasks, so an index of
any size is built in parallel and stays off-heap. Filtering needs no shuffle: each URL's candidate
rules are hashed in the JVM and looked up by vectorised binary search, and every hit is verified
against the stored string to rule out hash collisions.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    left,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kpimart.llm.batches import concat_ranges
from kpimart.llm.columns import ascii_lower, unpack_row, with_struct_fields
from kpimart.runtime import checkpointed, new_scratch_path, register_module_by_value
from kpimart.sources.files import resolve_filesystem
from kpimart.storage.folders import make_folder, qualify_path

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlIndex(NamedTuple):
    """Rule file locations and the host depths and path lengths in use. Key ``k`` is in ``files[k % len(files)]``."""

    folder: str
    files: Sequence[str | None]
    host_depths: Sequence[int]
    path_lengths: Sequence[int]
    key_bits: int


def _hash_rule(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _write_partition(rules: pa.Table, folder: str) -> pa.Table:
    # Use a unique file name per attempt so a retried or speculative task cannot corrupt the file the index uses.
    partition_id = rules["part"][0].as_py()
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    sorted_rules = rules.drop_columns("part").sort_by("key").combine_chunks()
    fs, path = resolve_filesystem(folder)
    with fs.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, sorted_rules.schema
    ) as writer:
        writer.write_table(sorted_rules)
    return pa.table({"part": [partition_id], "name": [name]})


def build_index(
    rules: DataFrame, rules_per_file: int = 1_000_000, key_bits: int = 64
) -> UrlIndex:
    """Build an index of ``rules (host, path, verdict)`` in a new folder in the shared scratch space.

    A null path is treated as empty and matches every URL on the host. Rules with no host, a non-empty path without
    a leading slash, or a verdict other than allow or block are dropped. If duplicate rules conflict,
    block takes precedence. Reducing ``key_bits`` causes more collisions but does not change the results.
    """
    spark = rules.sparkSession
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        host.rlike("^[^/]+$") & path.rlike("^(/|$)") & col("verdict").isin(ALLOW, BLOCK)
    )
    distinct_rules = checkpointed(
        valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
            bool_or(col("verdict") == BLOCK).alias("blocks")
        )
    )
    n_rules, depths, lengths = distinct_rules.agg(
        count("*"),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()

    folder = qualify_path(spark, new_scratch_path(spark, "url_index"))
    n_files = n_rules // rules_per_file + 1
    make_folder(spark, folder)
    rule = concat("host", "path")
    hashed_rules = distinct_rules.select(
        _hash_rule(rule, key_bits).alias("key"), rule.alias("rule"), "blocks"
    )
    partitions = hashed_rules.withColumn("part", pmod("key", lit(n_files))).groupBy(
        "part"
    )
    file_names = dict(
        partitions.applyInArrow(
            lambda table: _write_partition(table, folder), "part long, name string"
        ).collect()
    )
    return UrlIndex(
        folder,
        [file_names.get(i) for i in range(n_files)],
        sorted(depths),
        sorted(lengths),
        key_bits,
    )


def _build_candidate_rules(host: Column, path: Column, index: UrlIndex) -> Column:
    """Build the rule strings that could match a URL, with their hashes. Longest first, ties broken by longer host."""

    def append_path_prefixes(suffix: Column) -> Column:
        lengths = F.filter(
            lit(list(index.path_lengths)).cast("array<int>"),
            lambda length: length <= F.length(path),
        )
        return transform(
            lengths,
            lambda length: struct(
                F.length(suffix) + length,
                F.length(suffix),
                concat(suffix, left(path, length)).alias("rule"),
            ),
        )

    depths = lit(list(index.host_depths)).cast("array<int>")
    suffixes = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    rules = sort_array(
        flatten(transform(array_distinct(suffixes), append_path_prefixes)), asc=False
    )["rule"]
    return transform(
        rules,
        lambda rule: struct(
            _hash_rule(rule, index.key_bits).alias("key"), rule.alias("rule")
        ),
    )


def _lookup_first_match(
    batches: Iterable[pa.Array], files: Sequence[str | None]
) -> Iterator[pa.Array]:
    """For each candidate list, yield the first rule found in the index and whether it blocks the URL."""
    mapped_rules = {
        partition_id: pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
        for partition_id, name in enumerate(files)
        if name
    }
    for batch in batches:
        keys, candidates = batch.flatten().flatten()
        keys = keys.to_numpy()
        url_idx = pc.list_parent_indices(batch).to_numpy()
        partition_ids = keys % len(files)
        found = np.zeros(len(keys), bool)
        blocks = np.zeros(len(keys), bool)
        for partition_id, rules in mapped_rules.items():
            candidate_idx = np.flatnonzero(partition_ids == partition_id)
            rule_keys = rules["key"].to_numpy()
            starts = np.searchsorted(rule_keys, keys[candidate_idx])
            n_hits = (
                np.searchsorted(rule_keys, keys[candidate_idx], side="right") - starts
            )
            probe_idx = np.repeat(candidate_idx, n_hits)
            rule_idx = concat_ranges(starts, n_hits)
            is_match = pc.equal(
                candidates.take(probe_idx), rules["rule"].take(rule_idx)
            ).to_numpy(zero_copy_only=False)
            found[probe_idx[is_match]] = True
            blocks[probe_idx[is_match]] = (
                rules["blocks"].take(rule_idx[is_match]).to_numpy(zero_copy_only=False)
            )
        first_match = np.full(len(batch), len(keys))
        np.minimum.at(first_match, url_idx[found], np.flatnonzero(found))
        match_idx = pa.array(first_match, mask=first_match == len(keys))
        yield pa.StructArray.from_arrays(
            [candidates.take(match_idx), pa.array(blocks).take(match_idx)],
            ["rule", "blocks"],
        )


def classify_urls(pages: DataFrame, index: UrlIndex, default: str = ALLOW) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict`` to ``pages``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows,
    up to ``?`` or ``#``. A rule matches its host and all subdomains by path prefix. The longest match takes
    precedence, then the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified independently, so duplicates
    are preserved. Existing columns with an output name are overwritten; all others pass through.
    """
    for name in filter(None, index.files):
        pages.sparkSession.sparkContext.addFile(f"{index.folder}/{name}")

    @arrow_udf("rule string, blocks boolean")
    def match_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _lookup_first_match(batches, index.files)

    extract_group = partial(
        regexp_extract,
        coalesce(col("url").cast("string"), lit("")),
        _HOST_AND_PATH_PATTERN,
    )
    parsed = pages.select(
        struct("*").alias("row"),
        ascii_lower(extract_group(1)).alias("host"),
        extract_group(2).alias("path"),
    )
    with_candidates = with_struct_fields(
        parsed,
        struct(
            _build_candidate_rules(col("host"), col("path"), index).alias("candidates")
        ),
    )
    verdict = when(col("blocks"), BLOCK).when(~col("blocks"), ALLOW).otherwise(default)
    classified = with_struct_fields(
        with_candidates, match_rule("candidates")
    ).withColumn("verdict", verdict)
    return unpack_row(classified, "host", "path", "rule", "verdict")
