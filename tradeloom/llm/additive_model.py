"""Generalised additive model with pairwise interactions for binary classification.

Features are discretised into quantile bins. The log-odds are an intercept plus one lookup table
entry per feature and per selected feature pair, so each table can be plotted as a curve or heat map.

The tables are trained by cyclic boosting: each round fits one shallow tree per term and adds its
output, scaled by the learning rate, to that term's table. Interactions are fitted after the main
effects and are selected by how much a single tree on the pair would reduce the remaining loss.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tradeloom.llm.training import logistic


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks low-support leaves."""

    bins: int = 64
    pair_bins: int = 16
    rounds: int = 60
    pair_rounds: int = 30
    pairs: int = 8
    depth: int = 2
    learning_rate: float = 0.1
    ridge: float = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.cuts, strict=True)
        bins = [np.searchsorted(edges, values[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the feature matrix."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return logistic(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit on a feature matrix, falling back to the smoothed base rate if a class is missing."""
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    intercept = float(np.log((positives + 0.5) / (negatives + 0.5)))
    if not (positives and negatives):
        return AdditiveModel(intercept, [])
    values = np.asfortranarray(values)
    log_odds = np.full(len(labels), intercept)

    bin_edges = [_compute_bin_edges(column, params.bins) for column in values.T]
    main_effects = [
        _init_term((feature,), bin_edges) for feature in range(len(bin_edges))
    ]
    _boost(main_effects, values, labels, log_odds, params.rounds, params)

    interactions = _select_interaction_terms(values, labels, log_odds, params)
    _boost(interactions, values, labels, log_odds, params.pair_rounds, params)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(column)
    quantiles = np.unique(
        np.quantile(column, np.arange(num_bins) / num_bins, method="lower")
    )
    indices = np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _select_interaction_terms(
    values: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, params: BoostingParams
) -> list[Term]:
    """Select the feature pairs for which one split per feature best explains the residuals."""
    bin_edges = [_compute_bin_edges(column, params.pair_bins) for column in values.T]
    predicted = logistic(log_odds)

    def score_interaction(term: Term) -> float:
        cumulative = (
            _build_gradient_histograms(term, term.cells(values), labels, predicted)
            .cumsum(1)
            .cumsum(2)
        )
        rows = cumulative[:, :, -1:]
        columns = cumulative[:, -1:]
        total = cumulative[:, -1:, -1:]
        quadrants = (
            cumulative,
            rows - cumulative,
            columns - cumulative,
            total - rows - columns + cumulative,
        )
        return sum(_gain(quadrant, params.ridge) for quadrant in quadrants).max()

    candidates = [
        _init_term(pair, bin_edges) for pair in combinations(range(len(bin_edges)), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: params.pairs]


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            histograms = _build_gradient_histograms(
                term, cells, labels, logistic(log_odds)
            )
            step = params.learning_rate * _fit_tree(
                histograms, params.depth, params.ridge
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _build_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients (residuals) and Hessians of the log loss per table cell."""
    derivatives = (labels - predicted, predicted * (1 - predicted))
    histograms = [
        np.bincount(cells, weights, term.table.size) for weights in derivatives
    ]
    return np.reshape(histograms, (2, *term.table.shape))


def _fit_tree(histograms: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Fit a greedy tree to the gradient histograms and return the Newton step for each cell."""
    total = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(total, ridge), None
    for axis in range(1, histograms.ndim if depth else 1):
        marginal = (
            np.moveaxis(histograms, axis, 1)
            .reshape(2, histograms.shape[axis], -1)
            .sum(axis=2)
        )
        left_sums = marginal.cumsum(axis=1)[:, :-1]
        gains = _gain(left_sums, ridge) + _gain(total[:, None] - left_sums, ridge)
        if gains.max(initial=0) > best_gain:
            best_gain, best_split = gains.max(), ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(histograms.shape[1:], total[0] / (total[1] + ridge))
    child_steps = [
        _fit_tree(child, depth - 1, ridge)
        for child in np.split(histograms, *best_split)
    ]
    return np.concatenate(child_steps, best_split[1] - 1)


def _gain(gradient_sums: np.ndarray, ridge: float) -> np.ndarray:
    return gradient_sums[0] ** 2 / (gradient_sums[1] + ridge)
