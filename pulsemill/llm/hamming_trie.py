"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

The trie is traversed in pairs of nodes. Taking different branches adds one to a pair's distance,
and the pair is pruned, along with its descendants, as soon as that exceeds `max_distance`.

To distribute the join, the bits are assigned round-robin to `max_distance` + 1 blocks, and each
block forms the prefix of one trie. Two close fingerprints must agree on at least one whole block,
so they share a subtree in that trie, and subtrees can be self-joined in separate tasks. A subtree
that is too large for a task is partitioned again on its remaining bits. No links are missed.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, collect_set, lit, size, xxhash64

from pulsemill.llm import batches
from pulsemill.operators.combine import look_up, union_all
from pulsemill.runtime import materialize, repartition_across_cores

MAX_SUBTREE_SIZE = 250_000

_FINGERPRINT_BITS = 64
_PAIR_BATCH_SIZE = 1 << 15


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_subtree_size: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance` bits.

    `fingerprints` must be materialized, with distinct longs in a `fingerprint` column. Each task
    merges the pairs it finds with union-find and emits at most one edge per fingerprint in each
    subtree, rather than every pair in a cluster.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the number of differing bits must be from 0 to {_FINGERPRINT_BITS // 4 - 1}"
        )

    def find_spanning_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            leaves = batch["leaves"].flatten().to_numpy().view(np.uint64)
            leaves = leaves[
                np.lexsort((leaves, pc.list_parent_indices(batch["leaves"])))
            ]
            offsets = batches.lengths_to_offsets(pc.list_value_length(batch["leaves"]))
            parents = np.arange(len(leaves))
            for left, right in find_close_pairs(leaves, offsets, max_distance):
                _union(parents, left, right)
            a = leaves.view(np.int64)
            b = leaves[_find_roots(parents, parents)].view(np.int64)
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})

    batches.limit_arrow_batch_size(fingerprints.sparkSession)
    assignments = _partition_into_subtrees(fingerprints, max_distance, max_subtree_size)
    subtrees = assignments.groupBy("subtree").agg(
        collect_set("fingerprint").alias("leaves")
    )
    multi_leaf_subtrees = repartition_across_cores(
        subtrees.filter(size("leaves") > 1), xxhash64("subtree")
    )
    return multi_leaf_subtrees.select("leaves").mapInArrow(
        find_spanning_edges, "a long, b long"
    )


def find_close_pairs(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all leaf pairs within `max_distance` bits in each trie, in batches.

    Each trie is a sorted slice of `leaves` between consecutive `offsets`, and a node is the range
    of leaves below it. Arrays of node pairs are traversed depth first to bound memory usage.
    """
    cumulative_ones = np.zeros((_FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for bit in range(_FINGERPRINT_BITS):
        cumulative_ones[bit, 1:] = np.cumsum((leaves >> np.uint64(bit)) & np.uint64(1))
    starts, ends = offsets[:-1], offsets[1:]
    stack = [
        (
            _FINGERPRINT_BITS - 1,
            np.array([starts, ends, starts, ends, 0 * starts], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if bit < 0:
            yield pairs[0], pairs[2]
        elif pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
        elif pairs.size:
            stack.append(
                (
                    bit - 1,
                    _expand_child_pairs(pairs, cumulative_ones[bit], max_distance),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs by one trie level, pruning those that exceed `max_distance`.

    The rows of `pairs` are the left node's start and end, the right node's start and end, and the
    Hamming distance so far.
    """

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = end - (cumulative_ones[end] - cumulative_ones[start])
        return [(start, split_index), (split_index, end)]

    left_children = split_node(*pairs[0:2])
    right_children = split_node(*pairs[2:4])
    child_pairs = []
    for left_bit, (left, left_end) in enumerate(left_children):
        for right_bit, (right, right_end) in enumerate(right_children):
            distances = pairs[4] + (left_bit ^ right_bit)
            is_nonempty = (left < left_end) & (right < right_end)
            # Skip symmetric duplicates and single leaves paired with themselves.
            is_candidate = (left <= right) & (right_end - left > 1)
            valid_indices = np.flatnonzero(
                is_nonempty & is_candidate & (distances <= max_distance)
            )
            child_pairs.append(
                [
                    row[valid_indices]
                    for row in (left, left_end, right, right_end, distances)
                ]
            )
    return np.concatenate(child_pairs, axis=1)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of `nodes`, applying path halving to `parents` in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes.copy()] = grandparents
        nodes = grandparents
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _partition_into_subtrees(
    fingerprints: DataFrame, max_distance: int, max_subtree_size: int
) -> DataFrame:
    """Assign each `fingerprint` to its subtrees. A `subtree` key is a mask and the masked bits."""
    completed, masks = [], {0}
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    while True:
        extended_masks = {mask: _extend_mask(mask, max_distance) for mask in masks}
        assignments = _explode_by_masks(pending, extended_masks)
        masks = set(chain.from_iterable(extended_masks.values()))
        # A subtree with at most `max_distance` unmasked bits is tiny and cannot be split further.
        is_splittable = bit_count("subtree.mask") < _FINGERPRINT_BITS - max_distance
        sizes = assignments.filter(is_splittable).groupBy("subtree").count()
        oversized = materialize(sizes.filter(col("count") > max_subtree_size))
        if oversized.isEmpty():
            return union_all([*completed, assignments])
        assignments = materialize(
            look_up(assignments, oversized, ["subtree"], "fingerprint")
        )
        completed.append(assignments.filter("count IS NULL").drop("count"))
        pending = assignments.filter("count IS NOT NULL").select(
            "fingerprint", "subtree.mask"
        )


def _explode_by_masks(
    fingerprints: DataFrame, extended_masks: dict[int, list[int]]
) -> DataFrame:
    entries = (
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in child_masks)})"
        for mask, child_masks in extended_masks.items()
    )
    masked = fingerprints.selectExpr(
        "*", f"explode(map({', '.join(entries)})[mask]) AS m"
    )
    return masked.selectExpr(
        "fingerprint", "struct(m AS mask, fingerprint & m AS bits) AS subtree"
    )


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` with each of `max_distance` + 1 blocks of its unset bits, as signed longs."""
    unset_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
    bit_values = [
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in unset_bits
    ]
    return [
        mask + sum(bit_values[block :: max_distance + 1])
        for block in range(max_distance + 1)
    ]
