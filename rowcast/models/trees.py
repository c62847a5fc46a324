"""Binary classification trees and forests: loading, scoring and rule extraction.

A node table has ``model_name``, ``tree_no``, ``node_no``, ``feature``, ``threshold``,
``left_groups`` and ``node_share``. The root is node 1, and node n has the children 2n and 2n + 1.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.sqltext import (
    array_of,
    lookup_by_interval,
    constant_array,
    is_in,
    literal,
    quoted,
)
from rowcast.operators.bounded import collect_bounded
from rowcast.operators.encoding import Features
from rowcast.operators.reshape import stack
from rowcast.reports import Report, create_local_df

LEAF = "leaf"
ROOT = 1

MAX_INLINE_NODES = 2_000
MAX_NODES = 1_000_000

SAVED_TREES_SCHEMA = (
    "model_name string, tree_no int, node_no int, feature string, threshold double, "
    "left_groups array<string>, node_share double"
)
_TRAVERSAL_NODE_SCHEMA = (
    "position int, share double, slot int, threshold double, groups array<string>, "
    "left int, right int"
)


class Node(NamedTuple):
    """A tree node. Rows go left if the feature is at most ``threshold`` or in ``left_groups``."""

    share: float
    feature: str = LEAF
    threshold: float = 0.0
    left_groups: tuple[str, ...] | None = None

    def goes_left(self) -> str:
        if self.left_groups is None:
            return f"{quoted(self.feature)} <= {literal(self.threshold)}"
        return is_in(f"string({quoted(self.feature)})", self.left_groups)

    def condition(self, left: bool, categories: Mapping[str, Sequence[str]]) -> str:
        """Return a branch's predicate as readable SQL, avoiding NOT IN for known ``categories``."""
        if self.left_groups is None:
            threshold = np.format_float_positional(self.threshold, trim="-")
            return f"{self.feature} {'<=' if left else '>'} {threshold}"
        operator, values = "IN", set(self.left_groups)
        if not left and self.feature in categories:
            values = set(categories[self.feature]) - values
        elif not left:
            operator = "NOT IN"
        in_list = ", ".join(
            "'" + value.replace("'", "''") + "'" for value in sorted(values)
        )
        return f"{self.feature} {operator} ({in_list})"


@dataclass(frozen=True)
class Tree:
    nodes: Mapping[int, Node]

    def leaves(self, node_no: int = ROOT) -> Iterator[int]:
        """Yield the node numbers of a subtree's leaves, from left to right."""
        if self.nodes[node_no].feature == LEAF:
            yield node_no
        else:
            yield from self.leaves(2 * node_no)
            yield from self.leaves(2 * node_no + 1)

    def expression(self, node_no: int = ROOT) -> str:
        """Build a SQL expression that returns the probability at the leaf a row reaches."""
        node = self.nodes[node_no]
        if node.feature == LEAF:
            return literal(node.share)
        left, right = (self.expression(2 * node_no + side) for side in (0, 1))
        return f"if({node.goes_left()}, {left}, {right})"

    def share(self, node_no: int) -> float:
        return self.nodes[node_no].share

    def rule(self, node_no: int, categories: Mapping[str, Sequence[str]]) -> str:
        """Return the decision path from the root to a node as a SQL predicate."""
        path = [node_no >> shift for shift in reversed(range(node_depth(node_no)))]
        predicates = [
            self.nodes[child // 2].condition(child % 2 == 0, categories)
            for child in path
        ]
        return " AND ".join(predicates) or "TRUE"

    def cut(self, depth: int) -> "Tree":
        """Return a truncated copy of the tree in which the nodes at ``depth`` are leaves."""
        return Tree(
            {
                node_no: node if node_depth(node_no) < depth else Node(node.share)
                for node_no, node in self.nodes.items()
                if node_depth(node_no) <= depth
            }
        )


def node_depth(node_no: int) -> int:
    return node_no.bit_length() - 1


class TreeId(NamedTuple):
    model_name: str
    tree_no: int


def count_by_cell(
    df: DataFrame,
    features: Features,
    edges: Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``n_rows``) and positives (``n_hits``) per combination of bins and categories.

    Each numeric feature is rounded up to its next bin edge. A tree that splits only at ``edges``
    routes all rows of a cell identically, so it can be fitted or evaluated on the cells alone.
    """
    bin_exprs = [
        f"{lookup_by_interval(quoted(column), edges[column], [*edges[column], math.inf])} {quoted(column)}"
        for column in features.numeric
    ]
    return (
        df.selectExpr("label", *map(quoted, [*by, *features.categorical]), *bin_exprs)
        .groupBy(*map(quoted, [*by, *features.columns]))
        .agg(F.count("*").alias("n_rows"), F.sum("label").alias("n_hits"))
    )


def split_cells_by_label(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per observed ``label``, with its count in ``n_rows``."""
    exploded_df = cells.selectExpr(
        "*", "posexplode(array(n_rows - n_hits, n_hits)) AS (label, _n)"
    )
    return (
        exploded_df.filter("_n > 0")
        .drop("n_rows", "n_hits")
        .withColumnRenamed("_n", "n_rows")
    )


@dataclass(frozen=True)
class TreeModels:
    """Named models of one or more trees. Each model averages its trees' leaf probabilities.

    Scoring is a projection with no joins. Small models are compiled into nested conditionals. For
    large models or small inputs, the nodes are embedded as constant arrays and traversed per row.
    """

    features: Features
    trees: Mapping[TreeId, Tree]

    @classmethod
    def from_table(cls, nodes: DataFrame, features: Features) -> "TreeModels":
        tree_nodes = defaultdict(dict)
        for row in collect_bounded(nodes, MAX_NODES, "tree nodes"):
            groups = (
                tuple(row.left_groups) if row.feature in features.categorical else None
            )
            # Spark orders NaN above every number, so it sends the same rows left as infinity.
            threshold = math.inf if math.isnan(row.threshold) else row.threshold
            node = Node(row.node_share, row.feature, threshold, groups)
            tree_nodes[TreeId(row.model_name, row.tree_no)][row.node_no] = node
        return cls(
            features,
            {tree_id: Tree(tree_nodes[tree_id]) for tree_id in sorted(tree_nodes)},
        )

    @classmethod
    def of(
        cls, features: Features, models: Mapping[str, Sequence[Tree]]
    ) -> "TreeModels":
        trees = {
            TreeId(name, tree_no): tree
            for name, forest in models.items()
            for tree_no, tree in enumerate(forest)
        }
        return cls(features, trees)

    @property
    def probability_columns(self) -> dict[str, str]:
        """Mapping from model name to its output column in ``with_probabilities``."""
        names = dict.fromkeys(tree_id.model_name for tree_id in self.trees)
        return {name: f"probability_{index}" for index, name in enumerate(names)}

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the models as a node table that ``from_table`` can read."""
        return create_local_df(spark, self.node_rows(), SAVED_TREES_SCHEMA)

    def node_rows(self) -> list[tuple]:
        return [
            (
                *tree_id,
                node_no,
                node.feature,
                node.threshold,
                node.left_groups or (),
                node.share,
            )
            for (tree_id, node_no), node in self._nodes.items()
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table to a new Parquet folder."""
        self.node_table(spark).coalesce(1).write.parquet(folder)

    def with_probabilities(self, df: DataFrame, few_rows: bool = False) -> DataFrame:
        """Add each model's probability of label 1, using the names in ``probability_columns``.

        The probability is null if any numeric feature is null. Set ``few_rows`` when the input is
        too small to justify compiling the trees.
        """
        # Using a lambda for the null check also keeps the trees out of whole-stage code generation,
        # which would put them all in one method too large to JIT-compile and run ten times slower.
        numeric_array = array_of(
            f"double({quoted(column)})" for column in self.features.numeric
        )
        all_non_null = f"forall({numeric_array}, _number -> _number IS NOT NULL)"
        probability_exprs = []
        for name, column in self.probability_columns.items():
            forest = {
                key: tree for key, tree in self.trees.items() if key.model_name == name
            }
            if self._fits_in_plan and not few_rows:
                total = _pairwise_sum([tree.expression() for tree in forest.values()])
            else:
                leaf_probabilities = TreeModels(self.features, forest)._of_leaves(
                    "share"
                )
                total = _pairwise_array_sum(leaf_probabilities, len(forest))
            probability_exprs.append(
                f"if({all_non_null}, {total} / {len(forest)}, NULL) AS {column}"
            )
        return df.selectExpr("*", *probability_exprs)

    def score(self, df: DataFrame, few_rows: bool = False) -> DataFrame:
        """Return one row per input row and model, with ``model_name`` and ``probability``."""
        scored_df = self.with_probabilities(df, few_rows)
        return stack(
            scored_df, self.probability_columns, "model_name", "probability", df.columns
        )

    def cells(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate labelled rows into cells that no tree splits further; see ``count_by_cell``."""
        if not self._fits_in_plan:
            counts = [F.count("*").alias("n_rows"), F.sum("label").alias("n_hits")]
            return df.groupBy(*by, *self.features.columns).agg(*counts)
        thresholds = defaultdict(set)
        for node in self._nodes.values():
            thresholds[node.feature].add(node.threshold)
        edges = {column: sorted(thresholds[column]) for column in self.features.numeric}
        return count_by_cell(df, self.features, edges, by)

    def leaf_counts(self, cells: DataFrame) -> DataFrame:
        """Sum cell counts per leaf, keyed by ``model_name``, ``tree_no`` and ``node_no``."""
        node_keys = constant_array(
            (
                {**tree_id._asdict(), "node_no": node_no}
                for tree_id, node_no in self._nodes
            ),
            "struct<model_name: string, tree_no: int, node_no: int>",
        )
        return (
            cells.selectExpr(
                "*", f"explode_outer({self._of_leaves('position')}) AS leaf"
            )
            .filter("leaf IS NOT NULL")
            .groupBy("leaf")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_hits").alias("n_hits"))
            .selectExpr(f"inline(array({node_keys}[leaf]))", "n_rows", "n_hits")
        )

    def node_counts(
        self, cells: DataFrame
    ) -> dict[tuple[TreeId, int], tuple[int, int]]:
        """Return row and positive counts for each visited node, keyed by tree and node number."""
        counts = {}
        for name, tree_no, leaf, n_rows, n_positives in self.leaf_counts(
            cells
        ).collect():
            for shift in range(node_depth(leaf) + 1):
                node_key = TreeId(name, tree_no), leaf >> shift
                total_rows, total_positives = counts.get(node_key, (0, 0))
                counts[node_key] = total_rows + n_rows, total_positives + n_positives
        return counts

    def importances(self, cells: DataFrame) -> Report:
        """Report split counts and normalised Gini importance on ``cells``, per model and feature."""
        counts = self.node_counts(cells)
        n_splits, gains = Counter(), defaultdict(Counter)
        for (tree_id, node_no), node in self._nodes.items():
            n_splits[tree_id.model_name, node.feature] += 1
            child_counts = [
                counts.get((tree_id, 2 * node_no + side)) for side in (0, 1)
            ]
            if all(child_counts):
                (n_left, left_positives), (n_right, right_positives) = child_counts
                rate_diff = left_positives / n_left - right_positives / n_right
                gain = 2 * n_left * n_right * rate_diff**2 / (n_left + n_right)
                gains[tree_id.model_name][node.feature] += gain
        totals = {name: gains[name].total() or 1.0 for name in self.probability_columns}
        rows = [
            (name, feature, n_splits[name, feature], gains[name][feature] / total)
            for name, total in totals.items()
            for feature in self.features.columns
        ]
        return Report(
            "model_name string, feature string, n_splits bigint, importance double",
            rows,
        )

    def rules(self, categories: Mapping[str, Sequence[str]] | None = None) -> Report:
        """Report each leaf's decision rule and probability. ``leaf_id`` starts at 0 in each tree."""
        rows = [
            (
                *tree_id,
                leaf_id,
                leaf,
                tree.rule(leaf, categories or {}),
                tree.share(leaf),
            )
            for tree_id, tree in self.trees.items()
            for leaf_id, leaf in enumerate(tree.leaves())
        ]
        key_schema = "model_name string, tree_no int, leaf_id int, node_no int"
        return Report(f"{key_schema}, rule_text string, probability double", rows)

    def segments(
        self, cells: DataFrame, categories: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Join ``rules`` with each leaf's ``n_rows`` and ``n_hits``, using 0 for empty leaves."""
        rules = self.rules(categories).to_frame(cells.sparkSession)
        joined_df = rules.join(
            self.leaf_counts(cells), ["model_name", "tree_no", "node_no"], "left"
        )
        return joined_df.fillna(0, ["n_rows", "n_hits"])

    @cached_property
    def _nodes(self) -> dict[tuple[TreeId, int], Node]:
        """All nodes, keyed by tree and node number. Their order sets their constant array index."""
        return {
            (tree_id, node_no): node
            for tree_id, tree in self.trees.items()
            for node_no, node in tree.nodes.items()
        }

    @property
    def _fits_in_plan(self) -> bool:
        return len(self._nodes) <= MAX_INLINE_NODES

    def _of_leaves(self, field: str) -> str:
        """Build a SQL array of the ``share`` or ``position`` of the leaf reached in each tree.

        Every traversal runs to the depth of the deepest tree, so both child pointers of a leaf
        refer to the leaf itself.
        """
        position = {key: index for index, key in enumerate(self._nodes)}
        feature_index = {
            column: index for index, column in enumerate(self.features.columns)
        }
        nodes = [
            {
                "position": position[tree_id, node_no],
                "share": node.share,
                "slot": feature_index.get(node.feature),
                "threshold": node.threshold,
                "groups": node.left_groups,
                "left": position.get(
                    (tree_id, 2 * node_no), position[tree_id, node_no]
                ),
                "right": position.get(
                    (tree_id, 2 * node_no + 1), position[tree_id, node_no]
                ),
            }
            for (tree_id, node_no), node in self._nodes.items()
        ]
        when_clauses = " ".join(
            (
                f"WHEN {index} THEN array_contains(_nodes[_at].groups, string({quoted(column)}))"
                if column in self.features.categorical
                else f"WHEN {index} THEN {quoted(column)} <= _nodes[_at].threshold"
            )
            for column, index in feature_index.items()
        )
        next_node = f"if(CASE _nodes[_at].slot {when_clauses} END, _nodes[_at].left, _nodes[_at].right)"
        max_depth = max((node_depth(node_no) for _, node_no in position), default=0)
        leaf = f"_nodes[aggregate(array_repeat(0, {max_depth}), _root, (_at, _) -> {next_node})]"
        roots = constant_array(
            (position[tree_id, ROOT] for tree_id in self.trees), "int"
        )
        # The outer lambda only binds the node array to a variable, so it appears once in the plan.
        nodes_expr = constant_array([nodes], f"array<struct<{_TRAVERSAL_NODE_SCHEMA}>>")
        return f"transform({nodes_expr}, _nodes -> transform({roots}, _root -> {leaf}.{field}))[0]"


def load_trees(spark: SparkSession, folder: str, features: Features) -> TreeModels:
    """Load models written by ``TreeModels.save``."""
    return TreeModels.from_table(
        spark.read.schema(SAVED_TREES_SCHEMA).parquet(folder), features
    )


def _pairwise_sum(addends: Sequence[str]) -> str:
    """Sum SQL expressions pairwise; a long chain would overflow the analyser's stack."""
    while len(addends) > 1:
        addends = [
            f"({' + '.join(addends[i : i + 2])})" for i in range(0, len(addends), 2)
        ]
    return addends[0]


def _pairwise_array_sum(array_expr: str, count: int) -> str:
    """Sum a SQL array in the same order as ``_pairwise_sum``, so the results are bit-identical."""
    pair_lambda = "_at -> _sums[_at] + coalesce(get(_sums, _at + 1), 0D)"
    pair_sums = f"transform(sequence(0, size(_sums) - 1, 2), {pair_lambda})"
    steps = f"array_repeat(0, {(count - 1).bit_length()})"
    return f"aggregate({steps}, {array_expr}, (_sums, _) -> {pair_sums})[0]"
