"""Tune the depth of a tree, or the depth and size of a forest, by validation accuracy."""

from collections.abc import Sequence
from typing import NamedTuple

from rowcast.models.fitted import Parts
from rowcast.models.tree_training import TreeTrainer
from rowcast.models.trees import Tree, TreeModels
from rowcast.models.tuning import index_of_best
from rowcast.operators.split import FIT, HOLDOUT, TRAINING_PARTS, VALIDATION
from rowcast.reports import Report
from rowcast.session import run_concurrently

TREE, FOREST = "tree", "forest"


class TreeSpec(NamedTuple):
    model_kind: str
    max_depth: int
    n_trees: int

    def fit(self, trainer: TreeTrainer, parts: Parts) -> list[Tree]:
        if self.model_kind == TREE:
            return trainer.fit_tree(parts, self.max_depth)
        return trainer.fit_forest(parts, self.max_depth, self.n_trees)


class TreeSearchResult(NamedTuple):
    candidates: Report
    model: TreeModels


def search_tree_sizes(
    trainer: TreeTrainer, depths: Sequence[int], forest_sizes: Sequence[int]
) -> TreeSearchResult:
    """Grid search on ``validation``, refit the best candidate and evaluate it once on ``holdout``.

    Trees are trained greedily and independently, so a shallower tree is a truncated deeper tree
    and a smaller forest is a subset of a larger one. Two fits therefore cover all candidates. Ties
    go to the candidate with the fewest leaves.
    """
    specs = [TreeSpec(TREE, depth, 1) for depth in depths]
    specs += [
        TreeSpec(FOREST, depth, size) for depth in depths for size in forest_sizes
    ]
    specs.sort(key=lambda spec: spec.n_trees * 2**spec.max_depth)

    max_specs = [
        TreeSpec(TREE, max(depths), 1),
        TreeSpec(FOREST, max(depths), max(forest_sizes)),
    ]
    tree, forest = run_concurrently(
        trainer.spark,
        [
            lambda spec=spec: trainer.with_inner_shares(spec.fit(trainer, [FIT]), [FIT])
            for spec in max_specs
        ],
    )
    fitted = {TREE: tree, FOREST: forest}
    candidates = {
        str(index): [
            tree.cut(spec.max_depth) for tree in fitted[spec.model_kind][: spec.n_trees]
        ]
        for index, spec in enumerate(specs)
    }
    scores = list(trainer.accuracies(candidates, [VALIDATION]).values())

    best_spec = specs[index_of_best(scores)]
    best_model = {best_spec.model_kind: best_spec.fit(trainer, TRAINING_PARTS)}
    (holdout_accuracy,) = trainer.accuracies(best_model, [HOLDOUT]).values()
    rows = [
        (
            *spec,
            score,
            spec == best_spec,
            holdout_accuracy if spec == best_spec else None,
        )
        for spec, score in zip(specs, scores, strict=True)
    ]
    metrics_schema = (
        "validation_accuracy double, is_best boolean, holdout_accuracy double"
    )
    report = Report(
        f"model_kind string, max_depth int, n_trees int, {metrics_schema}", rows
    )
    return TreeSearchResult(report, TreeModels.of(trainer.features, best_model))
