"""Gradient-boosted trees over binary features, scored as a native SQL expression.

Features are packed into one integer bitmask, so Spark can aggregate any number of examples into one row of counts per
bit pattern. Training on those counts produces the same trees as training on the individual examples.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tripmart.llm.calibration import logistic

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as plain floats."""

    mask: int
    if_set: "Split | float"
    if_clear: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        counts: Mapping[int, tuple[int, int]],
        n_trees: int = 30,
        depth: int = 3,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting with logistic loss, given `(positives, negatives)` counts per bit pattern."""
        margins, trees = dict.fromkeys(sorted(counts), 0.0), []
        for _ in range(n_trees):
            slopes = {}
            for pattern, margin in margins.items():
                prob = logistic(margin)
                total = sum(counts[pattern])
                slopes[pattern] = (
                    counts[pattern][0] - total * prob,
                    total * prob * (1 - prob),
                )
            trees.append(_grow_tree(slopes, depth, learning_rate))
            margins = {
                pattern: margin + _predict_tree(trees[-1], pattern)
                for pattern, margin in margins.items()
            }
        return cls(tuple(trees))

    def margin(self, pattern: int) -> float:
        """Return the log-odds for a single bit pattern."""
        return sum(_predict_tree(tree, pattern) for tree in self.trees)

    def margin_column(self, pattern: Column) -> Column:
        """Return the log-odds expression for a column of bit patterns."""
        return sum((_tree_to_column(tree, pattern) for tree in self.trees), lit(0.0))


def _grow_tree(
    slopes: Mapping[int, tuple[float, float]], depth: int, learning_rate: float
) -> Split | float:
    """Grow a tree greedily from `slopes`, which maps each pattern to its residual (negative gradient) and Hessian."""
    residual, hessian = _sum_gradients_and_hessians(slopes)
    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for bit in range(max(slopes, default=0).bit_length() if depth else 0):
        children = [
            {
                pattern: gh
                for pattern, gh in slopes.items()
                if pattern >> bit & 1 == side
            }
            for side in (1, 0)
        ]
        gain = (
            sum(g**2 / h for g, h in map(_sum_gradients_and_hessians, children))
            - residual**2 / hessian
        )
        if gain > best_gain:
            best_gain, best_split = gain, (1 << bit, children)
    if best_split is None:
        return learning_rate * residual / hessian
    return Split(
        best_split[0],
        *(_grow_tree(child, depth - 1, learning_rate) for child in best_split[1])
    )


def _sum_gradients_and_hessians(
    slopes: Mapping[int, tuple[float, float]],
) -> tuple[float, float]:
    return (
        sum(gh[0] for gh in slopes.values()),
        sum(gh[1] for gh in slopes.values()) + _L2_REGULARIZATION,
    )


def _predict_tree(node: Split | float, pattern: int) -> float:
    while isinstance(node, Split):
        node = node.if_set if pattern & node.mask else node.if_clear
    return node


def _tree_to_column(node: Split | float, pattern: Column) -> Column:
    if not isinstance(node, Split):
        return lit(node)
    is_set = pattern.bitwiseAND(node.mask) != 0
    return when(is_set, _tree_to_column(node.if_set, pattern)).otherwise(
        _tree_to_column(node.if_clear, pattern)
    )
