"""Exact Jaccard similarity self-join over word shingle sets, using dual traversal of signature trees.

Identical sets are first deduplicated into equivalence classes. Candidate classes are grouped into
blocks, and blocks too large for one task are split into tiles. Each task builds signature trees for
a pair of tiles and traverses them together. It emits one row per set rather than per pair, because
the pair count is quadratic in the size of a near-duplicate group. Tile pairs within a large group
are skipped when the group's links are already known.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kpimart.llm.batches import array_from_buffer, slice_text_batches
from kpimart.llm.bloom import split_by_ids
from kpimart.llm.columns import select_id_and_text
from kpimart.llm.shingle_blocks import assign_blocks, profile_corpus, build_shingle_sets
from kpimart.llm.signature_tree import (
    build_tree,
    compute_tree_height,
    find_similar_pairs,
    build_token_bitmaps,
)
from kpimart.operators.components import connected_components
from kpimart.operators.groups import broadcast_if_small, join_summary
from kpimart.runtime import checkpointed, register_module_by_value

register_module_by_value(__name__)

# Per-tile size limits: sets times shingles (which bounds the bitmap size in bits), and total shingles.
TILE_BITS = 1 << 29
_TILE_SHINGLES = 1 << 20
_LINK_SCHEMA = pa.schema(
    {"digest": pa.binary(), "a": pa.int64(), "b": pa.int64(), "n_links": pa.int64()}
)


def _compute_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": shingle_sets.digests(),
                "shingles": array_from_buffer(*shingle_sets),
            }
        )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's components in place, so ``roots`` maps every node to its component's minimum index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _join_tile_pair(
    rows: Iterable[dict], anchor: int, left_tile: int, right_tile: int, percent: int
) -> Iterator[dict]:
    """Join two tiles, yielding each linked set's id, local component root and number of linked documents."""
    members = sorted(
        {row["digest"]: row for row in rows}.values(), key=itemgetter("doc_id")
    )
    get_numeric_fields = itemgetter("tile", "n_shingles", "copies", "group")
    tiles, sizes, copies, groups = np.array(
        [get_numeric_fields(row) for row in members]
    ).T
    size_order = np.argsort(sizes, kind="stable")
    indices_by_tile = {
        tile: size_order[tiles[size_order] == tile] for tile in (left_tile, right_tile)
    }
    if not all(map(len, indices_by_tile.values())):
        return
    bitmaps = build_token_bitmaps(
        [np.frombuffer(row["shingles"], np.uint64) for row in members]
    )
    height = compute_tree_height(max(map(len, indices_by_tile.values())))
    trees = {
        tile: build_tree(bitmaps[indices], sizes[indices], height)
        for tile, indices in indices_by_tile.items()
    }
    # Two sets can share several blocks. Count their link only in the first to avoid double counting.
    earlier_anchors = build_token_bitmaps(
        [
            np.array([a for a in row["anchors"] if a < anchor], np.int64)
            for row in members
        ]
    )

    roots = np.arange(len(members))
    n_links = np.zeros(len(members), np.int64)
    for left_indices, right_indices in find_similar_pairs(
        trees[left_tile], trees[right_tile], percent
    ):
        a, b = (
            indices_by_tile[left_tile][left_indices],
            indices_by_tile[right_tile][right_indices],
        )
        _union_components(roots, a, b)
        is_new_link = (groups[a] != groups[b]) & ~(
            earlier_anchors[a] & earlier_anchors[b]
        ).any(axis=1)
        np.add.at(n_links, a, copies[b] * is_new_link)
        np.add.at(n_links, b, copies[a] * is_new_link)
    for row, root, count in zip(members, roots.tolist(), n_links.tolist()):
        if count or members[root] is not row:
            yield {
                "digest": row["digest"],
                "a": row["doc_id"],
                "b": members[root]["doc_id"],
                "n_links": count,
            }


def _join_sorted_tiles(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    tile_pairs = groupby(
        chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices),
        itemgetter("anchor", "left", "right"),
    )
    links = chain.from_iterable(
        _join_tile_pair(rows, *key, percent) for key, rows in tile_pairs
    )
    while chunk := list(islice(links, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _LINK_SCHEMA)


def _join_tiles(
    members: DataFrame, shingle_sets: DataFrame, partner_tiles: Column, percent: int
) -> DataFrame:
    """Replicate each member's set for every tile in ``partner_tiles``, partition by tile pair, and join each pair."""
    replicated = (
        members.join(shingle_sets, ["doc_id", "digest"])
        .withColumn("partner", explode(partner_tiles))
        .select(
            "anchor",
            least("tile", "partner").alias("left"),
            greatest("tile", "partner").alias("right"),
            "tile",
            "doc_id",
            "digest",
            "n_shingles",
            "copies",
            "group",
            "anchors",
            "shingles",
        )
    )
    partitioned = replicated.repartition(
        "anchor", "left", "right"
    ).sortWithinPartitions("anchor", "left", "right")
    join_partition = partial(_join_sorted_tiles, percent=percent)
    return checkpointed(
        partitioned.mapInArrow(
            join_partition, "digest binary, a long, b long, n_links long"
        )
    )


def _count_tiles(condition: Column, tile_bits: int) -> Column:
    """Return the number of tiles needed for the block members that satisfy ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
    return ceil(
        greatest(
            sqrt(total_shingles / tile_bits * count_if(condition)),
            total_shingles / _TILE_SHINGLES,
        )
    )


def _assign_tile(n_tiles: Column | str) -> Column:
    return pmod(xxhash64("digest", "anchor"), n_tiles)


def _list_tile_ids(n_tiles: Column) -> Column:
    return sequence(lit(0).cast("long"), n_tiles - 1)


def _join_except_largest_group(
    members: DataFrame, shingle_sets: DataFrame, percent: int, tile_bits: int
) -> DataFrame:
    """Self-join each block, skipping comparisons within the largest ``group`` of a multi-tile block."""
    group_sizes = members.filter("n_tiles > 1").groupBy("anchor", "group").count()
    largest_groups = group_sizes.groupBy("anchor").agg(
        F.max(struct("count", "group"))["group"].alias("main")
    )
    with_largest = members.join(broadcast_if_small(largest_groups), "anchor", "left")
    outside_largest = ~col("group").eqNullSafe(col("main"))
    tile_counts = with_largest.groupBy("anchor").agg(
        _count_tiles(outside_largest, tile_bits).alias("n_outer"),
        _count_tiles(~outside_largest, tile_bits).alias("n_inner"),
    )
    retiled = with_largest.join(
        broadcast_if_small(tile_counts.filter("n_outer > 0")), "anchor"
    ).withColumn(
        "tile",
        when(outside_largest, _assign_tile("n_outer")).otherwise(
            col("n_outer") + _assign_tile("n_inner")
        ),
    )
    partner_tiles = _list_tile_ids(
        col("n_outer") + when(outside_largest, col("n_inner")).otherwise(0)
    )
    return _join_tiles(retiled, shingle_sets, partner_tiles, percent)


def _compute_tile_core(tile: pa.Table) -> pa.Table:
    tokens, frequencies = np.unique_counts(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    )
    return pa.table(
        {
            "anchor": tile["anchor"][:1],
            "core": [tokens[2 * frequencies > len(tile)].tobytes()],
        }
    )


def _filter_near_core(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep sets within half the allowed difference of their core, so any two with the same core are linked."""

    def is_near_core(shingles: pa.Scalar, core: pa.Scalar) -> bool:
        set_tokens, core_tokens = (
            np.frombuffer(tokens.as_py(), np.uint64) for tokens in (shingles, core)
        )
        overlap = len(np.intersect1d(set_tokens, core_tokens, assume_unique=True))
        return 2 * (
            100 * (len(core_tokens) - overlap) + percent * (len(set_tokens) - overlap)
        ) <= (100 - percent) * len(core_tokens)

    for batch in batches:
        yield batch.filter(
            list(map(is_near_core, batch["shingles"], batch["core"]))
        ).drop_columns("shingles")


def _find_clique_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return links among the sets near a large block's core, with the same schema as ``_join_tiles``.

    A core holds the shingles found in most sets of one sample tile. It is only a heuristic, so every set
    is verified against it.
    """
    largest_block = F.max(struct("n_sets", "anchor", "tile")).alias("home")
    assignments = (
        members.filter("n_tiles > 1")
        .groupBy("doc_id", "digest", "copies")
        .agg(largest_block)
        .select("*", "home.*")
    )
    assigned_sets = assignments.join(shingle_sets, ["doc_id", "digest"])
    samples = assigned_sets.filter("tile = 0").select("anchor", "shingles").distinct()
    cores = samples.groupBy("anchor").applyInArrow(
        _compute_tile_core, "anchor long, core binary"
    )
    candidates = join_summary(assigned_sets, cores, ["anchor"]).select(
        "doc_id", "digest", "copies", "shingles", "core"
    )
    clique_members = checkpointed(
        candidates.mapInArrow(
            partial(_filter_near_core, percent=percent),
            candidates.drop("shingles").schema,
        )
        .withColumn("core", xxhash64("core"))
        .distinct()
    )
    clique_totals = clique_members.groupBy("core").agg(
        F.min("doc_id").alias("b"), F.sum("copies").alias("total")
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return clique_members.join(broadcast_if_small(clique_totals), "core").select(
        "digest", col("doc_id").alias("a"), "b", n_links
    )


def _with_group_id(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    return members.join(groups, key, "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _count_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int, tile_bits: int
) -> DataFrame:
    """Count each link once, using clique sizes for links within a clique and the tree join for the rest."""
    clique_links = _find_clique_links(members, shingle_sets, percent)
    grouped = checkpointed(
        _with_group_id(
            members, clique_links.select("digest", col("b").alias("group")), "digest"
        )
    )
    return _join_except_largest_group(grouped, shingle_sets, percent, tile_bits).union(
        clique_links
    )


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, percent: int, tile_bits: int
) -> DataFrame:
    """Find connected components, skipping redundant tile comparisons.

    A block's tiles are first joined along the edges of a binary tree, which connects even a loose group of
    near-duplicates in linear time. Only sets outside the block's largest component are then compared with all others.
    """
    tile = col("tile")
    tree_neighbours = array_distinct(
        array(tile, shiftright(tile, 1), 2 * tile, 2 * tile + 1)
    )
    partner_tiles = F.filter(tree_neighbours, lambda tile_id: tile_id < col("n_tiles"))
    roots = connected_components(
        _join_tiles(
            members.withColumn("group", col("doc_id")),
            shingle_sets,
            partner_tiles,
            percent,
        )
    )
    pending_members = members.filter("n_tiles > 2")
    if pending_members.isEmpty():
        return roots
    grouped = checkpointed(
        _with_group_id(pending_members, roots.toDF("doc_id", "group"), "doc_id")
    )
    return connected_components(
        _join_except_largest_group(grouped, shingle_sets, percent, tile_bits)
        .select("a", "b")
        .union(roots)
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    tile_bits: int = TILE_BITS,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Each document is represented by its distinct ``width``-word shingles, compared as 64-bit hashes. Text
    is split on ASCII whitespace and A to Z are lowercased. A text with fewer words forms a single shingle.
    Two documents are linked if their Jaccard similarity is greater than or equal to ``percent``.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts linked documents.

    Exact duplicates, and near-duplicates close to a single original, take linear time at any group size.
    For looser groups, counting must enumerate every link, though task size stays bounded. If ``count_links``
    is false, ``n_links`` is omitted and the search is limited to links that could merge two components.

    A null, empty or blank text has no shingles and forms a singleton component. A row with a null id has
    no links and a null component. Duplicate rows count as copies and each get an output row; different
    texts that share an id can have their components merged through it. Other columns are ignored.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            f"need a similarity from 1 to 100 percent and a positive width, not {percent} and {width}"
        )
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    profiles, common_shingles = profile_corpus(texts, width)
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    classes = checkpointed(
        profiles.filter(is_linkable)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    block_assignments = checkpointed(
        assign_blocks(texts_with_id, classes, common_shingles, width, percent)
    )
    block_sizes = block_assignments.groupBy("anchor").agg(
        F.count("*").alias("n_sets"),
        _count_tiles(lit(True), tile_bits).alias("n_tiles"),
    )
    members = checkpointed(
        block_assignments.join(
            broadcast_if_small(block_sizes.filter("n_sets > 1")), "anchor"
        ).withColumns(
            {
                "tile": _assign_tile("n_tiles"),
                "anchors": collect_list("anchor").over(Window.partitionBy("digest")),
            }
        )
    )
    candidate_texts, _ = split_by_ids(texts_with_id, members)
    compute_shingles = partial(_compute_shingle_batches, width=width)
    shingle_sets = checkpointed(
        candidate_texts.mapInArrow(
            compute_shingles, "doc_id long, digest binary, shingles binary"
        )
    )

    result_exprs = {"component_id": coalesce("root", "doc_id")}
    if count_links:
        links = _count_links(members, shingle_sets, percent, tile_bits)
        roots = connected_components(links)
        classes = classes.join(
            links.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
            "digest",
            "left",
        )
        result_exprs["n_links"] = coalesce("n_links", lit(0)) + col("copies") - 1
    else:
        roots = _find_components(members, shingle_sets, percent, tile_bits)
    class_results = classes.join(
        roots, col("doc_id") == col("node"), "left"
    ).withColumns(result_exprs)
    linkable_docs = join_summary(
        profiles.filter(is_linkable),
        class_results.select("digest", *result_exprs),
        ["digest"],
    )
    unlinkable_docs = profiles.filter(~is_linkable).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    columns = ["doc_id", "n_shingles", *result_exprs]
    return linkable_docs.select(columns).union(unlinkable_docs.select(columns))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id from each ``jaccard_join`` component.

    Rows with no words or a null id are not considered duplicates and are kept. All columns pass through.
    """
    components = jaccard_join(docs, width, percent, count_links=False)
    duplicate_ids = checkpointed(
        components.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias("leads"),
            F.count("*").alias("n_rows"),
        )
        .filter("NOT leads OR n_rows > 1")
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    _, unique_rows = split_by_ids(rows.drop("text"), duplicate_ids)
    repeated_root_rows, _ = split_by_ids(rows, duplicate_ids.filter("leads"))
    deduplicated = repeated_root_rows.groupBy("doc_id").agg(
        max_by("row", struct("text")).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))
