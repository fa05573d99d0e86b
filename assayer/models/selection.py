"""Feature selection with Boruta shadow features, and permutation importance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean, median
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from assayer.execution import run_concurrently
from assayer.functions.sql import quoted, quote_identifiers, sql_literal
from assayer.models.bins import Bins
from assayer.models.blocks import Block, Blocks
from assayer.models.features import Features, Model
from assayer.models.forests import Bags, feature_gains
from assayer.models.groves import Growth, Sample, all_rows, grow
from assayer.models.trees import binned_blocks
from assayer.operators.columns import derive_columns
from assayer.operators.metrics import accuracy
from assayer.operators.ranking import with_row_number
from assayer.sources.literals import from_rows

MIN_SHADOW_FEATURES = 5
_RUNS_PER_PASS = 16
_DECISIONS_SCHEMA = """feature STRING, runs INT, hits INT, mean_importance DOUBLE, decision STRING,
                selected BOOLEAN"""
_STATISTICS_SCHEMA = """feature STRING, decision STRING, importances ARRAY<DOUBLE>,
                 best_copies ARRAY<DOUBLE>, mean_importance DOUBLE, median_importance DOUBLE,
                 min_importance DOUBLE, max_importance DOUBLE, hit_share DOUBLE"""


@dataclass
class ShadowRuns:
    """Importance history and decisions of a Boruta feature selection.

    ``importances`` holds each feature's importance in every run until it is rejected, and
    ``best_copies`` holds the maximum shadow feature importance of each run. ``decided`` maps each
    confirmed or rejected feature to its decision and the run in which it was made.
    """

    importances: dict[str, list[float]]
    best_copies: list[float]
    decided: dict[str, tuple[str, int]]

    def add_run(
        self, importances: dict[str, float], shadow_max: float, significance: float
    ) -> None:
        """Record a run, then confirm or reject features by a binomial test (p = 0.5) on hits."""
        self.best_copies.append(shadow_max)
        n_runs = len(self.best_copies)
        for name, importance in importances.items():
            self.importances[name].append(importance)
            hits = self._hits(name, n_runs)
            for decision, count in (("confirmed", n_runs - hits), ("rejected", hits)):
                if _binomial_cdf(count, n_runs) < significance:
                    self.decided.setdefault(name, (decision, n_runs))

    def sure_runs(self, limit: int, significance: float) -> range:
        """Return up to ``limit`` next runs, ending with the first that could reject a feature."""
        completed = len(self.best_copies)
        min_hits = min(
            self._hits(name, completed)
            for name in self.importances
            if name not in self.decided
        )
        ends = range(completed + 1, completed + limit + 1)
        rejection_ends = (
            end for end in ends if _binomial_cdf(min_hits, end) < significance
        )
        return range(completed, next(rejection_ends, ends[-1]))

    def decision(self, name: str) -> tuple[str, int]:
        """Return a feature's decision and the number of runs it is based on."""
        return self.decided.get(name, ("tentative", len(self.best_copies)))

    def decisions(self, spark: SparkSession) -> DataFrame:
        """Return each feature's decision, with its runs, hits and mean importance up to then.

        Confirmed features are selected. A tentative feature is selected if its median importance
        exceeds the median of the per-run maximum shadow importances.
        """
        rows = []
        for name, history in self.importances.items():
            decision, n_runs = self.decision(name)
            beats_shadow = decision == "tentative" and median(history) > median(
                self.best_copies
            )
            selected = decision == "confirmed" or beats_shadow
            rows.append(
                (
                    name,
                    n_runs,
                    self._hits(name, n_runs),
                    fmean(history[:n_runs]),
                    decision,
                    selected,
                )
            )
        return from_rows(spark, rows, _DECISIONS_SCHEMA)

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance history and summary statistics.

        Each row also has the per-run maximum shadow importances and the hit rate over all runs.
        """
        n_runs, rows = len(self.best_copies), []
        for name, history in self.importances.items():
            summary = (
                fmean(history),
                median(history),
                min(history),
                max(history),
                self._hits(name, n_runs) / n_runs,
            )
            rows.append(
                (name, self.decision(name)[0], history, self.best_copies, *summary)
            )
        return from_rows(spark, rows, _STATISTICS_SCHEMA)

    def _hits(self, name: str, n_runs: int) -> int:
        pairs = zip(self.importances[name][:n_runs], self.best_copies, strict=False)
        return sum(importance > shadow_max for importance, shadow_max in pairs)


class _ShadowBags(NamedTuple):
    """Bootstrap sampler over the ``kept`` features, followed by shadows of the ``copied`` ones."""

    bags: Bags
    kept: Sequence[int]
    copied: Sequence[int]

    def __call__(self, block: Block) -> Sample:
        codes, labels, _ = block.once(all_rows, self.bags.features)
        rng = np.random.default_rng([*self.bags.seed, block.number, 1])
        augmented = np.hstack(
            [codes[:, self.kept], rng.permuted(codes[:, self.copied], axis=0)]
        )
        return Sample(np.ascontiguousarray(augmented), labels, self.bags.draws(block))


def select_by_shadow_features(
    df: DataFrame,
    label: str,
    features: Features,
    key: str,
    trees: int,
    growth: Growth,
    max_runs: int = 300,
    significance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Confirm or reject each feature with :func:`shadow_runs` and return the decisions."""
    bins, blocks = binned_blocks(df, label, features, growth, key=key)
    with blocks:
        runs = shadow_runs(bins, blocks, trees, growth, max_runs, significance, seed)
    return runs.decisions(df.sparkSession)


def shadow_runs(
    bins: Bins,
    blocks: Blocks,
    trees: int,
    growth: Growth,
    max_runs: int = 300,
    significance: float = 0.001,
    seed: int = 0,
) -> ShadowRuns:
    """Run the Boruta algorithm (Kursa and Rudnicki, 2010) on rows packed into blocks by key.

    Each run fits a forest on the features not yet rejected and on newly permuted copies of them
    (shadow features). A feature scores a hit if its Gini importance exceeds that of every shadow
    feature. Runs continue until all features are decided or ``max_runs`` is reached. Runs up to
    the next possible rejection are batched so that they share passes over the data.
    """
    names = bins.names
    result = ShadowRuns({name: [] for name in names}, [], {})
    while (
        len(result.decided) < len(names)
        and (completed := len(result.best_copies)) < max_runs
    ):
        active = [
            i for i, name in enumerate(names) if result.decision(name)[0] != "rejected"
        ]
        runs = result.sure_runs(min(_RUNS_PER_PASS, max_runs - completed), significance)
        bags = [Bags(trees, len(names), (seed, run)) for run in runs]
        for gains in _forest_importances(
            blocks, bins, bags, active, growth, seed + completed
        ):
            importances = {
                names[i]: gain for i, gain in zip(active, gains.tolist(), strict=False)
            }
            result.add_run(importances, float(gains[len(active) :].max()), significance)
            if len(result.decided) == len(names):
                break
    return result


def permutation_importance(
    model: Model,
    df: DataFrame,
    label: str,
    features: Sequence[str],
    key: str,
    seed: int = 0,
) -> DataFrame:
    """Return the drop in accuracy on ``df`` when each feature is randomly permuted, for any model.

    Joining two random row numberings pairs each row with a donor row that supplies the permuted
    values. All features are then scored in one pass.
    """
    spark = df.sparkSession
    quoted_names = quote_identifiers(features)

    def with_random_row_number(input_df: DataFrame, salt: str) -> DataFrame:
        return with_row_number(
            input_df, [expr(f"xxhash64('{salt}', {seed}L, {quoted(key)})")]
        )

    values_df = df.selectExpr(
        quoted(key), f"struct({', '.join(quoted_names)}) AS _lent"
    )
    recipient_df, donor_df = run_concurrently(
        spark,
        lambda: with_random_row_number(df, "take"),
        lambda: with_random_row_number(values_df, "lend").drop(key),
    )
    variants_df = recipient_df.join(donor_df, "row_no").selectExpr(
        "*", f"explode({sql_literal([None, *features])}) AS _shuffled"
    )
    permuted_exprs = {
        feature: f"IF(_shuffled = {sql_literal(feature)}, _lent.{name}, {name})"
        for feature, name in zip(features, quoted_names, strict=True)
    }
    scores_df = accuracy(
        model.transform(derive_columns(variants_df, **permuted_exprs)),
        label,
        "predicted",
        ["_shuffled"],
    )
    accuracies = {row[0]: row.accuracy for row in scores_df.collect()}
    baseline = accuracies.pop(None, None)
    ranked = enumerate(
        sorted(accuracies, key=lambda name: (accuracies[name], name)), start=1
    )
    rows = [
        (name, baseline, baseline - accuracies[name], rank) for rank, name in ranked
    ]
    return from_rows(
        spark, rows, "feature STRING, accuracy DOUBLE, accuracy_drop DOUBLE, place INT"
    )


def _binomial_cdf(successes: int, trials: int) -> float:
    return sum(math.comb(trials, k) for k in range(successes + 1)) / 2**trials


def _forest_importances(
    blocks: Blocks,
    bins: Bins,
    bags: Sequence[Bags],
    active: list[int],
    growth: Growth,
    seed: int,
) -> list[np.ndarray]:
    """Return each run's mean Gini decrease per row for the active features, then their shadows."""
    shadowed = active * math.ceil(MIN_SHADOW_FEATURES / len(active))
    is_ordered = [bins.is_ordered[i] for i in active + shadowed]
    widths = [bins.widths[i] for i in active + shadowed]
    samplers = [(bag.trees, _ShadowBags(bag, active, shadowed)) for bag in bags]
    growth = replace(growth, tried_features=math.isqrt(len(is_ordered)))
    return [
        feature_gains(forest, len(is_ordered))
        / max(forest.counts[: forest.trees].sum(), 1)
        for forest in grow(blocks, samplers, is_ordered, widths, growth, seed)
    ]
