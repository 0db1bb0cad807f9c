"""Signature trees over a bounded number of token sets, with a similarity join by dual-tree traversal."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

FAN_OUT = 4
_WORDS_PER_STEP = 1 << 18


class TreeLevel(NamedTuple):
    """One level of the tree. Each node stores the OR of its subtree's bitmaps and the min and max set size.

    ``most_bits`` is the maximum popcount of any single set's bitmap in the subtree.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray


def build_token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token that occurs in at least two sets.

    The popcount of the AND of two rows is therefore their exact intersection size.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    n_words = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids[shared_mask] * n_words + (bits >> 6),
        np.uint64(1) << (bits & 63).view(np.uint64),
    )
    return bitmaps.reshape(-1, n_words)


def compute_tree_height(n_sets: int) -> int:
    return next(height for height in range(64) if FAN_OUT**height >= n_sets)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the tree levels from leaves to root. Input sorted by set size gives the tightest size bounds."""
    levels = [
        TreeLevel(
            bitmaps, sizes, sizes, np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        )
    ]
    reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
    for _ in range(height):
        starts = np.arange(0, len(levels[-1].bitmaps), FAN_OUT)
        levels.append(
            TreeLevel(
                *(
                    reducer.reduceat(field, starts)
                    for reducer, field in zip(reducers, levels[-1])
                )
            )
        )
    return levels


def may_link(
    left: TreeLevel, right: TreeLevel, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the Jaccard upper bound for nodes ``a`` and ``b`` reaches ``percent``. Exact at the leaves."""
    overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(left.most_bits[a], right.most_bits[b]))
    best_left_size = np.clip(overlap, left.smallest[a], left.largest[a])
    best_right_size = np.clip(overlap, right.smallest[b], right.largest[b])
    return 100 * overlap >= percent * (best_left_size + best_right_size - overlap)


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sets with a Jaccard similarity of at least ``percent``, in bounded batches.

    Traverses both trees together, depth first, pruning node pairs that cannot contain a match.
    A self-join yields each pair once.
    """
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    batch_size = max(_WORDS_PER_STEP // left[0].bitmaps.shape[1], 1)
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        is_candidate = may_link(left[height], right[height], a, b, percent)
        if height == 0:
            if left is right:
                is_candidate &= a != b
            yield a[is_candidate], b[is_candidate]
            continue
        a, b = (a[is_candidate, None] * FAN_OUT + left_child).ravel(), (
            b[is_candidate, None] * FAN_OUT + right_child
        ).ravel()
        is_valid = (a < len(left[height - 1].bitmaps)) & (
            b < len(right[height - 1].bitmaps)
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        stack += [
            (height - 1, a[i : i + batch_size], b[i : i + batch_size])
            for i in range(0, len(a), batch_size)
        ]
