"""A generative label model that learns labeling function accuracies and correlations (Ratner et al., 2017).

Given a row's latent label, each noisy labeling function (LF) fires with its own probability, which may also depend
on one other LF. These dependencies form a forest, as in a tree-augmented naive Bayes model, so correlated LFs are
not double-counted. The model is fitted to vote pattern counts, so the training data size is bounded by the number
of LFs rather than the number of rows.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, lit

from viewtally.llm.expressions import sigmoid

MAX_LABELING_FUNCTIONS = 18
EM_ITERATIONS = 50
# Prior firing rates of an LF on negative and positive rows, and the prior's strength as a pseudo-count.
PRIOR_RATES = np.array([0.005, 0.3])
PRIOR_ROWS = 2.0
# Initial probability of a positive label when zero, one, or multiple LFs fire.
INITIAL_POSTERIORS = np.array([0.01, 0.4, 0.9])
# Once each class has this many labeled rows, cap the total unlabeled weight at this fraction of the labeled weight.
ENOUGH_LABELS, UNLABELLED_WEIGHT = 10, 0.25


@dataclass(frozen=True)
class LabelModel:
    """``rates[lf, parent fired, label]`` is an LF's firing probability. ``parents`` is -1 for LFs with no parent."""

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray

    def log_chances(self) -> np.ndarray:
        """Return log probabilities indexed by ``[lf, parent fired, lf fired, label]``."""
        return np.log(np.stack([1 - self.rates, self.rates], axis=2))

    def posterior(self, votes: Column) -> Column:
        """Return the probability of a positive label, given an array with one boolean per LF."""
        log_odds = lit(float(np.log(self.positive_share / (1 - self.positive_share))))
        for lf_index, log_ratios in enumerate(np.diff(self.log_chances())):
            parent = int(self.parents[lf_index])
            outcome_index = votes[lf_index].cast("int") + (
                2 * votes[parent].cast("int") if parent >= 0 else 0
            )
            log_odds += get(lit(log_ratios.ravel()), outcome_index)
        return sigmoid(log_odds)


@dataclass(frozen=True)
class _VotePatterns:
    """Distinct ``votes`` patterns, with the allowed labels and row count for each."""

    votes: np.ndarray
    allowed: np.ndarray
    counts: np.ndarray

    def first_guess(self) -> np.ndarray:
        positive_probs = INITIAL_POSTERIORS[np.minimum(self.votes.sum(axis=1), 2)]
        return self.label_mass(np.stack([1 - positive_probs, positive_probs], axis=1))

    def label_mass(self, probs: np.ndarray) -> np.ndarray:
        """Return the expected negative and positive row counts for each pattern."""
        probs = probs * self.allowed
        return self.counts[:, None] * probs / probs.sum(axis=1, keepdims=True)


def fit_label_model(votes_df: DataFrame, num_lfs: int) -> LabelModel:
    """Fit the model to the ``votes`` of all rows. A non-null ``label`` (0 or 1) is treated as ground truth.

    Dependencies are tried greedily by descending conditional mutual information. One is kept if its log-likelihood
    gain exceeds the BIC penalty for its two parameters and it predicts the known labels no worse. EM restarts for each
    candidate, because a model that treats two correlated LFs as independent mistakes their agreement for the label.
    """
    if num_lfs > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"the patterns of more than {MAX_LABELING_FUNCTIONS} voters might not fit in memory; merge some"
        )
    rows = sorted(
        votes_df.groupBy("votes", coalesce("label", lit(-1))).count().collect()
    )
    labels, counts = np.array([row[1:] for row in rows], float).reshape(-1, 2).T
    votes = np.array([row[0] for row in rows], int).reshape(-1, num_lfs)
    patterns = _VotePatterns(
        votes,
        np.stack([labels != 1, labels != 0], axis=1),
        _downweight_unlabelled(counts, labels),
    )

    bic_penalty = np.log(patterns.counts.sum() + 2)
    mutual_info = _conditional_mutual_information(patterns)
    model, loglik, label_loglik = _run_em(patterns, np.full(num_lfs, -1))
    for pair in sorted(
        combinations(range(num_lfs), 2), key=lambda pair: -mutual_info[pair]
    ):
        if (
            mutual_info[pair] > bic_penalty
            and (parents := _add_dependency(model.parents, *pair)) is not None
        ):
            candidate, candidate_loglik, candidate_label_loglik = _run_em(
                patterns, parents
            )
            if (
                candidate_loglik > loglik + bic_penalty
                and candidate_label_loglik >= label_loglik
            ):
                model = candidate
                loglik = candidate_loglik
                label_loglik = candidate_label_loglik
    return model


def _downweight_unlabelled(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Downweight unlabeled rows so they do not dominate the labeled ones (Nigam et al., 2000).

    The positive class has subgroups that trigger different LFs. Without downweighting, the model would improve its
    fit by classifying one subgroup as negative.
    """
    if min(counts[labels == label].sum() for label in (0, 1)) < ENOUGH_LABELS:
        return counts
    num_labeled = counts[labels >= 0].sum()
    num_unlabeled = counts[labels < 0].sum()
    return np.where(
        labels < 0,
        counts * min(1, UNLABELLED_WEIGHT * num_labeled / max(num_unlabeled, 1)),
        counts,
    )


def _run_em(
    patterns: _VotePatterns, parents: np.ndarray
) -> tuple[LabelModel, float, float]:
    """Run expectation-maximization; return the model, its log-likelihood, and that of the labels given the votes."""
    votes, expected_counts = patterns.votes, patterns.first_guess()
    parent_votes = np.where(parents >= 0, votes[:, parents], 0)
    one_hot = np.stack([1.0 - parent_votes, parent_votes], axis=2)
    for _ in range(EM_ITERATIONS):
        totals, fired = (
            np.tensordot(mask, expected_counts, (0, 0))
            for mask in (one_hot, one_hot * votes[:, :, None])
        )
        prior = (expected_counts[:, 1].sum() + INITIAL_POSTERIORS[0]) / (
            expected_counts.sum() + 1
        )
        model = LabelModel(
            prior, parents, (fired + PRIOR_ROWS * PRIOR_RATES) / (totals + PRIOR_ROWS)
        )
        probs = np.exp(
            model.log_chances()[np.arange(len(parents)), parent_votes, votes].sum(
                axis=1
            )
        ) * [1 - prior, prior]
        expected_counts = patterns.label_mass(probs)
    likelihoods = (probs * patterns.allowed).sum(axis=1)
    return (
        model,
        patterns.counts @ np.log(likelihoods),
        patterns.counts @ np.log(likelihoods / probs.sum(axis=1)),
    )


def _conditional_mutual_information(patterns: _VotePatterns) -> np.ndarray:
    """Return the mutual information of each LF pair, given the initial label estimates, summed over all rows."""
    outcomes = np.stack([1 - patterns.votes, patterns.votes], axis=2)
    joint = (
        np.einsum("pia,pjb,pl->ijlab", outcomes, outcomes, patterns.first_guess())
        + 1e-9
    )
    independent = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    return (joint * np.log(joint / independent)).sum((2, 3, 4))


def _add_dependency(parents: np.ndarray, parent: int, child: int) -> np.ndarray | None:
    """Return a forest with ``child``'s tree rerooted at ``child`` under ``parent``, or None if that forms a cycle."""

    def path_to_root(node: int) -> list[int]:
        return [node, *path_to_root(parents[node])] if node >= 0 else []

    path = path_to_root(child)
    if path[-1] == path_to_root(parent)[-1]:
        return None
    new_parents = parents.copy()
    new_parents[path] = [parent, *path[:-1]]
    return new_parents
