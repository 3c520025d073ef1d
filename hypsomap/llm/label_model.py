"""A generative model of noisy, correlated labelling functions, based on data programming (Ratner et al., 2016).

A document's latent class determines how likely each labelling function (LF) is to fire. To avoid double counting
LFs with correlated errors, each is also conditioned on one other LF: its parent in the tree of the strongest
dependencies (Chow and Liu, 1968). Fitting requires only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

# Prior firing rates of an LF on its target class and on the other class.
_PRIOR_RATES = (0.4, 0.005)
_PRIOR_POSITIVE_SHARE = 0.05
_PRIOR_WEIGHT = 2.0

_EM_ITERATIONS = 30


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``rates[y, v, p]`` is the probability that LF ``v`` fires in class ``y``, given that its parent fired (p = 1)
    or did not (p = 0).
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_fired(fired, self.parents)
        ]
        log_lik_negative, log_lik_positive = np.log(
            np.where(fired, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            np.log(self.positive_share / (1 - self.positive_share))
            + log_lik_positive
            - log_lik_negative
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    fired: np.ndarray,
    n_unlabelled: np.ndarray,
    n_labelled: np.ndarray,
    lf_classes: np.ndarray,
) -> LabelModel:
    """Fit the model by expectation maximisation.

    ``fired`` has one row per vote pattern and one column per LF, ``n_labelled`` has one row of counts per class,
    and ``lf_classes`` holds the class each LF votes for. Labelled documents, if any, are upweighted so that their
    total weight is at least that of the unlabelled ones. The result also includes each LF's accuracy when it fires
    and the within-class correlations between LFs.
    """
    labelled_weights = n_labelled * max(
        1.0, n_unlabelled.sum() / max(n_labelled.sum(), 1)
    )
    p_positive = (
        fired[:, lf_classes == 1].sum(axis=1)
        > fired[:, lf_classes == 0].sum(axis=1) + 1
    ).astype(float)
    for _ in range(_EM_ITERATIONS):
        model = _maximisation_step(
            fired,
            labelled_weights + n_unlabelled * np.stack([1 - p_positive, p_positive]),
            lf_classes,
        )
        p_positive = model.posterior(fired)
    return model


def _maximisation_step(
    fired: np.ndarray, weights: np.ndarray, lf_classes: np.ndarray
) -> LabelModel:
    """Estimate the model parameters, given the weighted pattern counts ``weights[y]`` for each class ``y``."""
    states = np.stack([~fired, fired], axis=2).astype(float)
    joint = np.einsum("yn,nva,nwb->yvwab", weights, states, states, optimize=True)
    class_totals = weights.sum(axis=1)
    expected = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    expected /= np.maximum(class_totals, 1e-9)[:, None, None, None, None]
    mutual_information = (joint * np.log((joint + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 3, 4)
    )
    parents = _maximum_spanning_forest(
        mutual_information, least=np.log(class_totals.sum() + 2)
    )

    parent_fired = _parent_fired(fired, parents)
    parent_states = np.stack([1 - parent_fired, parent_fired], axis=2)
    prior = np.where(np.arange(2)[:, None] == lf_classes, *_PRIOR_RATES)[:, :, None]
    rates = (
        np.einsum("yn,nvp->yvp", weights, parent_states * fired[:, :, None])
        + _PRIOR_WEIGHT * prior
    ) / (np.einsum("yn,nvp->yvp", weights, parent_states) + _PRIOR_WEIGHT)
    n_fired = weights @ fired
    covariance = (joint - expected)[..., 1, 1].sum(axis=0)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        positive_share=(class_totals[1] + _PRIOR_WEIGHT * _PRIOR_POSITIVE_SHARE)
        / (class_totals.sum() + _PRIOR_WEIGHT),
        parents=parents,
        rates=np.clip(rates, 1e-12, 1 - 1e-12),
        accuracies=(n_fired[lf_classes, np.arange(len(lf_classes))] + 1)
        / (n_fired.sum(axis=0) + 2),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _maximum_spanning_forest(weights: np.ndarray, least: float) -> np.ndarray:
    """Return each node's parent (-1 for a root) in a maximum spanning forest of edges with weight above ``least``."""
    parents = np.full(len(weights), -1)
    best_weights = np.full(len(weights), least)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (fired[:, parents] & (parents >= 0)).astype(np.int64)
