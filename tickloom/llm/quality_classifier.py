"""Document quality scoring with a small ensemble of interpretable rules.

Implements RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Each path in a set of
shallow boosted trees becomes a conjunction of threshold conditions on text statistics. A lasso selects and weights a
sparse subset of these rules, which is compiled into a single Spark column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from tickloom.functions.numbers import all_of
from tickloom.llm.boosting import (
    Forest,
    BoostingParams,
    fit_forest,
    prior_log_odds,
    sigmoid,
)
from tickloom.llm.documents import unique_column_name
from tickloom.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    features,
    sample_labelled_documents,
)

MIN_SCORE = 0.3
RULE_BOOSTING_PARAMS = BoostingParams(trees=20)
# Scaled by the square root of the row count, since chance agreement with the labels grows at that rate.
L1_PENALTY = 0.05
NEWTON_STEPS = 25
COORDINATE_DESCENT_SWEEPS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds, each a (feature name, is lower bound, threshold) tuple."""

    bounds: tuple[tuple[str, bool, float], ...]

    @classmethod
    def from_path(cls, path: list[tuple[int, bool, float]]) -> "Rule":
        """Build a rule from a tree path, keeping the last (and so tightest) bound per feature and direction."""
        tightest_bounds = {
            (FEATURES[feature_index], above): threshold
            for feature_index, above, threshold in path
        }
        return cls(
            tuple(
                sorted((*key, threshold) for key, threshold in tightest_bounds.items())
            )
        )

    def holds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the rule."""
        masks = [
            (feature_matrix[:, FEATURES.index(name)] > threshold) == above
            for name, above, threshold in self.bounds
        ]
        return np.logical_and.reduce(masks)

    def column(self, feature_struct: Column) -> Column:
        """Return a boolean column that evaluates the rule on a feature struct."""
        return all_of(
            (
                feature_struct[name] > threshold
                if above
                else feature_struct[name] <= threshold
            )
            for name, above, threshold in self.bounds
        )

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {'>' if above else '<='} {threshold:.4g}"
            for name, above, threshold in self.bounds
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, feature_struct: Column) -> Column:
        """Return the probability of good quality for a feature struct."""
        terms = [
            when(rule.column(feature_struct), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = [f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items()]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def train(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit rules on at most ``max_rows`` labelled documents. A higher ``penalty`` selects fewer rules.

    Single-class labels produce a model with no rules that predicts that class. With no labels, every text scores 0.5.
    """
    return fit_rules(
        *sample_labelled_documents(
            documents, labels, id_column, text_column, label_column, max_rows
        ),
        penalty,
    )


def with_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``min_score``, otherwise 0.

    The score depends only on the row's full text, with null treated as empty. No shuffle is required.
    """
    features_column = unique_column_name(documents, "statistics")
    scored = documents.withColumn(features_column, features(text_column)).withColumn(
        "score", model.score(col(features_column))
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int")).drop(
        features_column
    )


def fit_rules(
    feature_matrix: np.ndarray, labels: np.ndarray, penalty: float = L1_PENALTY
) -> RuleEnsemble:
    """Fit a sparse rule ensemble to a feature matrix and its labels."""
    rules = _extract_distinct_rules(
        fit_forest(feature_matrix, labels, RULE_BOOSTING_PARAMS), feature_matrix
    )
    if not rules:
        return RuleEnsemble(prior_log_odds(labels), {})
    design = np.column_stack(
        [
            np.ones(len(feature_matrix), bool),
            *(rule.holds(feature_matrix) for rule in rules),
        ]
    )
    # Collapse rows that match the same rules into one weighted row for the lasso.
    packed = np.ascontiguousarray(np.packbits(design, axis=1))
    _, first_indices, group_ids = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    penalties = np.append(
        0, np.full(len(rules), penalty * np.sqrt(len(feature_matrix)))
    )
    weights = fit_lasso_logistic(
        design[first_indices].astype(float),
        np.bincount(group_ids, labels),
        np.bincount(group_ids),
        penalties,
    )
    return RuleEnsemble(
        float(weights[0]),
        {rule: float(weight) for rule, weight in zip(rules, weights[1:]) if weight},
    )


def fit_lasso_logistic(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with per-weight L1 ``penalties`` and return its weights.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, "Regularization Paths for
    Generalized Linear Models via Coordinate Descent", 2010), and is halved until it lowers the objective.
    """

    def objective(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            trials @ np.logaddexp(0, margins)
            - successes @ margins
            + penalties @ np.abs(candidate)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        hessian = design.T @ (
            design
            * (trials * np.maximum(probabilities * (1 - probabilities), 1e-6))[:, None]
        )
        step = (
            _run_coordinate_descent(
                hessian,
                design.T @ (successes - trials * probabilities),
                weights,
                penalties,
            )
            - weights
        )
        while np.abs(step).max() > TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding one weight at a time."""
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(COORDINATE_DESCENT_SWEEPS):
        for index in np.flatnonzero(
            (weights != 0) | (np.abs(neg_gradient) > penalties)
        ):
            rho = neg_gradient[index] + hessian[index, index] * weights[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0)
                / hessian[index, index]
            )
            neg_gradient -= hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights


def _extract_distinct_rules(forest: Forest, feature_matrix: np.ndarray) -> list[Rule]:
    """Return the forest's rules, shortest first, deduplicating those with identical or complementary row masks."""
    rules_by_split = {}
    for rule in sorted(
        map(Rule.from_path, forest.paths()), key=lambda rule: len(rule.bounds)
    ):
        mask = rule.holds(feature_matrix)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_split.values())
