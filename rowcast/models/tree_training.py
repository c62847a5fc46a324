"""Fit Gini decision trees and random forests with MLlib on pre-aggregated counts.

Two scans aggregate the rows into counts per cell (combination of bins), and the number of cells
does not grow with the data. MLlib then trains on those weighted cells. Training is independent of
row order and partitioning, so the same rows and seed always produce the same model.

Bootstrapping samples each row Poisson(1) times, so n identical rows are sampled Poisson(n) times.
Each tree in a forest therefore gets a Poisson weight per cell and label, regardless of table size.

Training uses MLlib's *regression* trees. On 0/1 labels their variance is half the Gini impurity,
so they choose the same splits as its classifiers, but they keep sibling leaves that predict the
same class with different probabilities, which the classifiers merge.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.draws import sample_poisson
from rowcast.functions.sqltext import quoted
from rowcast.models.fitted import Parts
from rowcast.models.trees import (
    LEAF,
    ROOT,
    Node,
    Tree,
    TreeModels,
    split_cells_by_label,
    count_by_cell,
)
from rowcast.operators.bounded import collect_bounded
from rowcast.operators.cutoffs import bin_edges
from rowcast.operators.encoding import (
    Codebook,
    Features,
    sort_by_frequency,
    assemble_feature_vectors,
)
from rowcast.session import cached, checkpoint, run_concurrently

N_BINS = 32
MAX_CATEGORY_COMBINATIONS = 100_000
PARALLEL_TREES = 10

_EXAMPLES_PER_PARTITION = 25_000

_SPLIT_LINE = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)")
_LEAF_LINE = re.compile(r"Predict: (\S+)")


class TreeTrainer:
    """Fit and evaluate trees on a DataFrame with the features, a 0/1 ``label`` and a ``part``.

    Bins and category codes are learned from the ``training`` splits, which must have no null
    features.
    """

    def __init__(
        self, df: DataFrame, features: Features, training: Parts, n_bins: int = N_BINS
    ):
        self.spark = df.sparkSession
        self.features = features
        self._n_bins = n_bins
        self._edges = bin_edges(
            df.filter(F.col("part").isin(*training)), features.numeric, n_bins
        )
        self._cells = checkpoint(count_by_cell(df, features, self._edges, by=["part"]))

        self._row_counts = Counter()
        frequencies = {column: Counter() for column in features.categorical}
        string_cols = [
            F.expr(f"string({quoted(column)})") for column in features.categorical
        ]
        totals = self._cells.groupBy("part", *string_cols).sum("n_rows")
        for part, *values, n_rows in collect_bounded(
            totals, MAX_CATEGORY_COMBINATIONS, "category mixes"
        ):
            self._row_counts[part] += n_rows
            if part in training:
                for column, value in zip(features.categorical, values, strict=True):
                    if value is None:
                        raise ValueError(
                            f"A tree cannot learn from rows whose {column} is null."
                        )
                    frequencies[column][value] += n_rows
        self.categories = {
            column: sort_by_frequency(counts) for column, counts in frequencies.items()
        }

    def row_counts(self) -> dict[Hashable, int]:
        return dict(self._row_counts)

    def cells(self, parts: Parts) -> DataFrame:
        return self._cells.filter(F.col("part").isin(*parts))

    def fit_tree(self, parts: Parts, max_depth: int, seed: int = 42) -> list[Tree]:
        """Fit a single decision tree whose leaves predict the mean label of their rows."""
        if not self._n_rows(parts):
            return []
        with cached(self._examples(parts)) as examples:
            return [
                self._grow(
                    DecisionTreeRegressor(maxDepth=max_depth, seed=seed), examples
                )
            ]

    def fit_forest(
        self, parts: Parts, max_depth: int, n_trees: int, seed: int = 42
    ) -> list[Tree]:
        """Fit a random forest on bootstrap samples, sampling sqrt(n_features) features per node."""
        if not self._n_rows(parts):
            return []
        sampling_keys = [str(seed), "label", *map(quoted, self.features.columns)]
        draws_expr = f"{sample_poisson('n_rows', sampling_keys, n_trees)} AS draws"
        bootstrap_df = self._examples(parts).selectExpr(
            "label", "features", "n_rows", draws_expr
        )
        # Checkpoint to truncate the lineage, so the upstream query is not replanned for each tree.
        with cached(checkpoint(bootstrap_df)) as examples:
            nonzero_draws = (
                examples.selectExpr("posexplode(draws)").filter("col > 0").select("pos")
            )
            trees_with_samples = {
                tree_no for (tree_no,) in nonzero_draws.distinct().collect()
            }

            def fit_bootstrap_tree(tree_no: int) -> Tree:
                estimator = RandomForestRegressor(
                    numTrees=1,
                    bootstrap=False,
                    featureSubsetStrategy="sqrt",
                    maxDepth=max_depth,
                    seed=seed + tree_no,
                )
                # Tiny datasets can yield an empty bootstrap sample; fall back to using each row once.
                weight = (
                    F.col("draws")[tree_no]
                    if tree_no in trees_with_samples
                    else F.col("n_rows")
                )
                sample = examples.select("label", "features", weight.alias("n_rows"))
                return self._grow(estimator, sample.filter("n_rows > 0"))

            fit_tasks = [
                partial(fit_bootstrap_tree, tree_no) for tree_no in range(n_trees)
            ]
            return run_concurrently(self.spark, fit_tasks, at_most=PARALLEL_TREES)

    def with_inner_shares(self, trees: Sequence[Tree], parts: Parts) -> list[Tree]:
        """Set each internal node's ``share`` to its mean label, so the trees can be truncated."""
        counts = TreeModels.of(self.features, {"model": trees}).node_counts(
            self.cells(parts)
        )
        nodes = [dict(tree.nodes) for tree in trees]
        for ((_, tree_no), node_no), (n_rows, n_positives) in counts.items():
            if (node := nodes[tree_no][node_no]).feature != LEAF:
                nodes[tree_no][node_no] = node._replace(share=n_positives / n_rows)
        return [Tree(tree_nodes) for tree_nodes in nodes]

    def accuracies(
        self, models: Mapping[str, Sequence[Tree]], parts: Parts
    ) -> dict[str, float | None]:
        """Return each model's accuracy, or None if there are no rows or the model has no trees."""
        scored_df = TreeModels.of(self.features, models).score(
            self.cells(parts), few_rows=True
        )
        accuracy_expr = (
            "sum(if(probability > 0.5, n_hits, n_rows - n_hits)) / sum(n_rows)"
        )
        accuracies = dict(
            scored_df.groupBy("model_name").agg(F.expr(accuracy_expr)).collect()
        )
        return {name: accuracies.get(name) for name in models}

    def _n_rows(self, parts: Parts) -> int:
        return sum(self._row_counts[part] for part in parts)

    def _grow(
        self,
        estimator: DecisionTreeRegressor | RandomForestRegressor,
        examples: DataFrame,
    ) -> Tree:
        """Fit a single-tree estimator to weighted examples."""
        # Allow one extra bin, because MLlib may add a bin for zero.
        max_bins = max([self._n_bins + 1, *map(len, self.categories.values())])
        debug_string = (
            estimator.setParams(maxBins=max_bins, weightCol="n_rows")
            .fit(examples)
            .toDebugString
        )
        matches = iter(
            match
            for line in debug_string.splitlines()
            if (match := _SPLIT_LINE.search(line) or _LEAF_LINE.search(line))
        )
        return Tree(dict(self._read_nodes(next(matches), matches, ROOT)))

    def _examples(self, parts: Parts) -> DataFrame:
        """Build a feature vector and ``n_rows`` weight per cell and label, ordered only by value."""
        columns = [*map(quoted, self.features.columns), "label"]
        max_cells = math.prod(
            map(len, [*self._edges.values(), *self.categories.values()])
        )
        n_examples = min(self._n_rows(parts), 2 * max_cells)
        counts_df = (
            split_cells_by_label(self.cells(parts))
            .repartition(math.ceil(n_examples / _EXAMPLES_PER_PARTITION), *columns)
            .groupBy(*columns)
            .agg(F.sum("n_rows").alias("n_rows"))
            .sortWithinPartitions(*columns)
        )
        codebook = Codebook.of(self.spark, self.categories)
        return assemble_feature_vectors(
            codebook.encode(counts_df), self.features, codebook.sizes, one_hot=False
        )

    def _read_nodes(
        self, match: re.Match, remaining: Iterator[re.Match], node_no: int
    ) -> Iterator[tuple[int, Node]]:
        """Parse a subtree from ``toDebugString``, PySpark's only view of the tree structure."""
        if match.re is _LEAF_LINE:
            yield node_no, Node(float(match[1]))
            return
        column = self.features.columns[int(match[1])]
        if column in self.features.categorical:
            groups = [
                self.categories[column][int(float(code))]
                for code in match[3].split(",")
            ]
            yield node_no, Node(math.nan, column, left_groups=tuple(groups))
        else:
            # MLlib splits midway between two bin edges; for raw values, that means the lower edge.
            edges = self._edges[column]
            yield node_no, Node(
                math.nan, column, edges[bisect_right(edges, float(match[2])) - 1]
            )
        yield from self._read_nodes(next(remaining), remaining, 2 * node_no)
        yield from self._read_nodes(next(remaining), remaining, 2 * node_no + 1)
