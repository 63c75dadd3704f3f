"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on the presence of words, prefixes, suffixes and
bigrams. A feature's second occurrence has its own weight, which distinguishes an isolated match
from repeated abuse. Weights are constrained to be non-negative, so adding benign text cannot
mask an insult.

Identity terms often appear in abusive text, so a naive classifier learns to treat them as toxic.
To counter this, each labelled sentence with an identity term is paired with counterfactuals that
substitute other terms, and the squared logit difference is added to the loss (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from hitmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    extend_hash,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
)
from hitmeter.llm.texts import ALPHANUMERIC_TABLE, Words, map_texts, iter_text_slices
from hitmeter.llm.training import LabelledSample, sigmoid

# Neutral identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "german",
        "french",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

AFFIX_BYTES = (4, 5, 6, 7)
# Max occurrences of a feature counted per text. Each is a *cue*: an indicator with its own weight.
CUES_PER_FEATURE = 2
MIN_RIDGE_PENALTY = 0.01
LOOKUP_BITS = 18
SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")
# Non-ASCII punctuation, symbols and spaces, which would otherwise be treated as part of a word.
UNICODE_SEPARATOR_PATTERN = (
    "[\u0080-\u00bf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe0f\U0001f000-\U0001faff]"
)


@dataclass(frozen=True)
class Training:
    """Hyperparameters. The sample is capped at `max_rows` whole texts and `max_bytes` in total.

    Up to `max_features` features are selected by their association with toxic texts. Some of
    these associations are spurious, so a weight is heavily regularised unless its log-likelihood
    ratio exceeds `chance_evidence`. `fairness` scales each sentence's mean squared
    counterfactual logit difference relative to the summed log loss.
    """

    max_rows: int = 8_000
    max_bytes: int = 32 << 20
    max_features: int = 1_000
    chance_evidence: float = 8.0
    fairness: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    sweeps: int = 30


class PresenceMatrix(NamedTuple):
    """A sparse binary matrix in COO format, stored as distinct (text index, cue index) pairs."""

    texts: np.ndarray
    cues: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their cue weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> ToxicityModel:
        """Train on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`, 1 if toxic).

        See `LabelledSample.draw` for null and duplicate handling. Unless both classes are
        present, the model predicts a constant score: high if all labels are toxic, otherwise low.
        """
        sample = LabelledSample.draw(
            documents, labels, config.max_rows, config.max_bytes
        )
        model = cls.from_sample(sample, config)
        del sample
        release_memory()
        return model

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, config: Training = Training()
    ) -> ToxicityModel:
        """Select features, pair sentences with their counterfactuals, and minimise the loss."""
        features, llr_scores = _select_features(sample, config.max_features)
        deltas = _compute_counterfactual_deltas(
            sample.texts, features, config.identity_terms
        )
        presence = build_presence_matrix(sample.texts, features)
        ridge_penalties = (
            MIN_RIDGE_PENALTY
            + (config.chance_evidence / np.maximum(llr_scores, 1e-3)) ** 4
        )
        weights, bias = _run_coordinate_descent(
            presence, sample.labels, deltas, ridge_penalties, config
        )
        weights_by_feature = weights.reshape(-1, CUES_PER_FEATURE)
        is_active = weights_by_feature.any(axis=1)
        return cls(features[is_active], weights_by_feature[is_active].ravel(), bias)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)), "DOUBLE", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the same probabilities as `score` for an in-memory Arrow array."""
        presence = build_presence_matrix(texts, self.features)
        weight_sums = np.bincount(
            presence.texts, self.weights[presence.cues], len(texts)
        )
        return sigmoid(self.bias + weight_sums)


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield (lowercased sentence, counterfactuals) for each identity term in each sentence."""
    for sentence in SENTENCE_END_PATTERN.split(text.lower()):
        words = set(re.findall(r"\w+", sentence))
        for terms in identity_terms:
            for term in sorted(words.intersection(terms)):
                segments = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield sentence, [
                    replacement.join(segments)
                    for replacement in terms
                    if replacement != term
                ]


def build_presence_matrix(texts: pa.Array, features: np.ndarray) -> PresenceMatrix:
    """Build the text-by-cue matrix for sorted `features`. A feature's cues are adjacent columns."""
    prefilter = np.zeros(1 << LOOKUP_BITS, bool)
    prefilter[features >> 64 - LOOKUP_BITS] = True
    flat_idx = [np.zeros(0, np.int64)]
    for text_ids, hashes in _extract_features(texts):
        candidates = np.flatnonzero(
            prefilter.take((hashes >> 64 - LOOKUP_BITS).view(np.int64))
        )
        feature_idx = np.searchsorted(features, hashes[candidates]).clip(
            max=len(features) - 1
        )
        is_match = features[feature_idx] == hashes[candidates]
        pair_keys = (
            text_ids[candidates[is_match]] * len(features) + feature_idx[is_match]
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        flat_idx.append(
            concat_ranges(
                unique_keys * CUES_PER_FEATURE, np.minimum(counts, CUES_PER_FEATURE)
            )
        )
    return PresenceMatrix(
        *np.divmod(np.concatenate(flat_idx), max(1, CUES_PER_FEATURE * len(features)))
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all feature occurrences, per slice and feature type."""
    for batch in iter_text_slices(texts):
        normalised = pc.utf8_lower(
            pc.replace_substring_regex(texts[batch], UNICODE_SEPARATOR_PATTERN, " ")
        )
        words = Words.of(normalised, ALPHANUMERIC_TABLE)
        text_ids = batch.start + sizes_to_group_ids(words.counts)
        hashes = words.hashes()
        yield text_ids, hashes
        bigram_idx = np.flatnonzero(text_ids[1:] == text_ids[:-1])
        yield text_ids[bigram_idx], extend_hash(hashes[:-1], hashes[1:])[bigram_idx]
        starts, lengths = words.starts, words.lengths
        for size in AFFIX_BYTES:
            long_idx = np.flatnonzero(lengths >= size)
            text_ids = text_ids[long_idx]
            starts = starts[long_idx]
            lengths = lengths[long_idx]
            for affix_type, affix_starts in enumerate(
                (starts, starts + lengths - size), 1
            ):
                yield text_ids, (
                    words.read(affix_starts, size) | np.uint64(affix_type << 56)
                ) * GOLDEN_RATIO_64


def _select_features(
    sample: LabelledSample, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features seen in at least two toxic texts, and their per-cue LLR scores."""
    is_toxic = sample.labels >= 0.5
    toxic_hashes = [np.zeros(0, np.uint64)]
    for text_ids, hashes in _extract_features(sample.texts.filter(is_toxic)):
        toxic_hashes.append(
            hashes[np.unique(extend_hash(hashes, text_ids), return_index=True)[1]]
        )
    toxic_hashes = np.concatenate(toxic_hashes)
    toxic_hashes.sort()
    features = np.unique(toxic_hashes[1:][toxic_hashes[1:] == toxic_hashes[:-1]])
    del toxic_hashes

    observed = np.zeros((2, CUES_PER_FEATURE * len(features)), np.int32)
    for batch in iter_text_slices(sample.texts):
        presence = build_presence_matrix(sample.texts[batch], features)
        in_toxic = is_toxic[batch][presence.texts]
        for counts, cues in zip(
            observed, (presence.cues[in_toxic], presence.cues[~in_toxic])
        ):
            counts += np.bincount(cues, minlength=len(counts))

    class_priors = np.array([is_toxic.sum(), (~is_toxic).sum()]) / max(1, len(is_toxic))
    llr_scores = _log_likelihood_ratios(observed, class_priors).reshape(
        -1, CUES_PER_FEATURE
    )
    top_idx = np.sort(np.argsort(-llr_scores.max(axis=1), kind="stable")[:max_features])
    top_idx = top_idx[llr_scores[top_idx].any(axis=1)]
    return features[top_idx], llr_scores[top_idx].ravel()


def _log_likelihood_ratios(
    observed: np.ndarray, class_priors: np.ndarray
) -> np.ndarray:
    """Return each cue's log-likelihood ratio (LLR), or 0 unless overrepresented in toxic texts."""
    llr_scores = np.zeros(observed.shape[1])
    overrepresented = np.flatnonzero(
        observed[0] * class_priors[1] > observed[1] * class_priors[0]
    )
    counts = observed[:, overrepresented]
    expected = np.outer(class_priors, counts.sum(axis=0))
    llr_scores[overrepresented] = (
        counts * np.log(np.maximum(counts, 1) / expected)
    ).sum(axis=0)
    return llr_scores


class _CounterfactualDeltas(NamedTuple):
    """A sparse matrix of the cues each term swap adds or removes, scaled by sqrt(swap weight)."""

    swaps: np.ndarray
    cues: np.ndarray
    values: np.ndarray


def _compute_counterfactual_deltas(
    texts: pa.Array, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> _CounterfactualDeltas:
    term_pattern = rf"\b({'|'.join(re.escape(term) for terms in identity_terms for term in terms)})\b"
    parts = [_CounterfactualDeltas(*np.zeros((3, 0), np.int64))]
    swap_count = 0
    cue_count = max(1, CUES_PER_FEATURE * len(features))
    for batch in iter_text_slices(texts):
        has_term = pc.match_substring_regex(
            texts[batch], term_pattern, ignore_case=True
        )
        originals, counterfactuals, swap_weights = [], [], []
        for text in texts[batch].filter(has_term).to_pylist():
            for sentence, variants in generate_counterfactuals(text, identity_terms):
                originals += [sentence] * len(variants)
                counterfactuals += variants
                swap_weights += [1 / len(variants) for _ in variants]
        matrices = (
            build_presence_matrix(pa.array(sentences, pa.string()), features)
            for sentences in (originals, counterfactuals)
        )
        old_idx, new_idx = (
            presence.texts * cue_count + presence.cues for presence in matrices
        )
        for sign, flat_idx in (
            (1, np.setdiff1d(new_idx, old_idx)),
            (-1, np.setdiff1d(old_idx, new_idx)),
        ):
            swaps, changed_cues = np.divmod(flat_idx, cue_count)
            parts.append(
                _CounterfactualDeltas(
                    swap_count + swaps,
                    changed_cues,
                    sign * np.sqrt(swap_weights)[swaps],
                )
            )
        swap_count += len(swap_weights)
    return _CounterfactualDeltas(*map(np.concatenate, zip(*parts)))


def _run_coordinate_descent(
    presence: PresenceMatrix,
    labels: np.ndarray,
    deltas: _CounterfactualDeltas,
    ridge_penalties: np.ndarray,
    config: Training,
) -> tuple[np.ndarray, float]:
    """Run coordinate descent with clipped Newton steps, most negative gradient first."""
    cue_count = len(ridge_penalties)
    texts_by_cue = _group_by_cue(presence.texts, presence.cues, cue_count)
    swaps_by_cue = _group_by_cue(deltas.swaps, deltas.cues, cue_count)
    values_by_cue = _group_by_cue(deltas.values, deltas.cues, cue_count)
    weights = np.zeros(cue_count)
    logit_diffs = np.zeros(deltas.swaps.max(initial=-1) + 1)
    # Fractional pseudocounts for both classes keep the bias finite.
    prior_toxic, prior_total = 0.1, 1.0
    bias = np.log(
        (labels.sum() + prior_toxic) / ((1 - labels).sum() + prior_total - prior_toxic)
    )
    logits = np.full(len(labels), bias)
    for _ in range(config.sweeps):
        gradients = np.bincount(
            presence.cues, (sigmoid(logits) - labels)[presence.texts], cue_count
        )
        active_cues = np.flatnonzero((weights > 0) | (gradients < 0))
        for cue in active_cues[np.argsort(gradients[active_cues], kind="stable")]:
            text_ids = texts_by_cue[cue]
            swaps = swaps_by_cue[cue]
            values = values_by_cue[cue]
            probs = sigmoid(logits[text_ids])
            gradient = (
                probs - labels[text_ids]
            ).sum() + 2 * config.fairness * values @ logit_diffs[swaps]
            hessian = probs @ (1 - probs) + 2 * config.fairness * values @ values
            weight = weights[cue]
            penalty = ridge_penalties[cue]
            step = max(
                _newton_step(gradient + penalty * weight, hessian + penalty), -weight
            )
            weights[cue] += step
            logits[text_ids] += step
            logit_diffs[swaps] += step * values
        probs = sigmoid(logits)
        baseline_prob = sigmoid(bias)
        step = _newton_step(
            (probs - labels).sum() + prior_total * baseline_prob - prior_toxic,
            probs @ (1 - probs) + prior_total * baseline_prob * (1 - baseline_prob),
        )
        bias += step
        logits += step
    return weights, float(bias)


def _newton_step(gradient: float, hessian: float, max_step: float = 3.0) -> float:
    return min(max_step, max(-max_step, -gradient / (hessian + 1e-9)))


def _group_by_cue(
    values: np.ndarray, cues: np.ndarray, cue_count: int
) -> list[np.ndarray]:
    sorted_values = values[np.argsort(cues, kind="stable")]
    return np.split(sorted_values, np.cumsum(np.bincount(cues, minlength=cue_count)))
