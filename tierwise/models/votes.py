"""Vectorized scoring of fitted trees on batches of rows, using a bitmask per node to track which rows reach it."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ROWS_PER_BLOCK = 2000

# Takes vectors as lists of (index, value) entries and yields a (n_trees, n_rows) matrix of weighted scores per batch.
TreeScorer = Callable[[pa.ListArray], Iterator[np.ndarray]]


def build_tree_scorer(
    nodes: np.ndarray, weights: Sequence[float], positions: Sequence[int]
) -> TreeScorer:
    """Build a scorer for the first ``len(weights)`` trees in ``nodes``. Feature ``n`` reads input ``positions[n]``.

    The closure captures only arrays, so executors do not need this library installed.
    """
    n_trees, batch_size = len(weights), ROWS_PER_BLOCK
    *int_fields, thresholds, values = nodes[nodes[:, 0] < n_trees].T
    tree_ids, node_ids, left, right, features = np.array(int_fields, np.int32)
    roots, leaves, splits = (
        np.flatnonzero(mask) for mask in (node_ids == 0, left < 0, left >= 0)
    )

    # Many splits share the same (input, threshold) condition. Deduplicate them so each is evaluated once.
    split_conditions = np.column_stack(
        [np.take(positions, features[splits]), thresholds[splits]]
    )
    conditions, inverse_indices = np.unique(
        split_conditions, axis=0, return_inverse=True
    )
    node_to_condition = np.zeros(len(tree_ids), np.int32)
    node_to_condition[splits] = inverse_indices.ravel()
    used_inputs, starts = np.unique(conditions[:, 0].astype(int), return_index=True)
    condition_slices = [
        slice(*bounds) for bounds in zip(starts, [*starts[1:], len(conditions)])
    ]
    # Inputs that no split uses all map to one scratch row of the dense input matrix.
    input_to_dense = np.full(used_inputs.max(initial=0) + 2, len(used_inputs))
    input_to_dense[used_inputs] = np.arange(len(used_inputs))

    # Leaves occupy the first slots, ordered by leaf index and then by tree.
    leaf_indices = (
        np.arange(len(leaves)) - np.searchsorted(leaves, roots)[tree_ids[leaves]]
    )
    n_padded_leaves = 2 ** int(leaf_indices.max()).bit_length()
    leaf_scores = np.zeros((n_trees, n_padded_leaves))
    leaf_scores[tree_ids[leaves], leaf_indices] = (
        np.take(weights, tree_ids[leaves]) * values[leaves]
    )
    slots = np.zeros(len(tree_ids), np.int32)
    n_slots = leaf_scores.size + len(splits)
    slots[leaves], slots[splits] = leaf_indices * n_trees + tree_ids[leaves], np.arange(
        leaf_scores.size, n_slots
    )

    levels = []
    level = roots
    root_slots = slots[roots]
    while len(level := level[left[level] >= 0]):
        children = roots[tree_ids[level]] + [left[level], right[level]]
        levels.append((slots[level], node_to_condition[level], *slots[children]))
        level = children.ravel()

    def evaluate_conditions(batch: pa.ListArray) -> np.ndarray:
        entries = batch.flatten()
        inputs = np.zeros((len(used_inputs) + 1, len(batch)))
        rows = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        inputs[
            input_to_dense.take(entries.field("index").to_numpy(), mode="clip"), rows
        ] = entries.field("value").to_numpy()
        goes_left = np.empty((len(conditions), len(batch)), bool)
        for input_values, condition_slice in zip(inputs, condition_slices):
            np.less_equal(
                input_values,
                conditions[condition_slice, 1:],
                out=goes_left[condition_slice],
            )
        return np.packbits(goes_left, axis=1)

    def score_batch(batch: pa.ListArray) -> np.ndarray:
        goes_left = evaluate_conditions(batch)
        node_masks = np.zeros((n_slots, goes_left.shape[1]), np.uint8)
        node_masks[root_slots] = 0xFF
        for parent_slots, condition_ids, left_slots, right_slots in levels:
            parent_mask = node_masks[parent_slots]
            left_mask = goes_left[condition_ids]
            node_masks[left_slots], node_masks[right_slots] = (
                parent_mask & left_mask,
                parent_mask & ~left_mask,
            )
        # Decode each row's leaf index: every halving of the leaf masks yields one bit.
        leaf_masks = node_masks[: leaf_scores.size].reshape(
            n_padded_leaves, n_trees, -1
        )
        predicted_leaves = np.zeros(
            (n_trees, len(batch)), np.min_scalar_type(n_padded_leaves - 1)
        )
        while len(leaf_masks) > 1:
            lower, upper = np.split(leaf_masks, 2)
            predicted_leaves = 2 * predicted_leaves + np.unpackbits(
                np.bitwise_or.reduce(upper), axis=1, count=len(batch)
            )
            leaf_masks = lower | upper
        scores = np.empty(predicted_leaves.shape)
        for tree_leaf_scores, tree_leaf_indices, tree_scores in zip(
            leaf_scores, predicted_leaves, scores
        ):
            tree_leaf_scores.take(tree_leaf_indices, out=tree_scores, mode="clip")
        return scores

    return lambda rows: (
        score_batch(rows.slice(start, batch_size))
        for start in range(0, len(rows), batch_size)
    )
