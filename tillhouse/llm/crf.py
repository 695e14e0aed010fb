"""Linear-chain conditional random field (CRF) over token sequences stored in one flat array.

Every sequence has an implicit start state with tag 0.
"""

import numpy as np

from tillhouse.llm.batches import offsets_to_segment_ids


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's tag on the highest-scoring path, given emission and transition scores.

    Each token is represented as a matrix of tag-to-tag scores. Adjacent matrices are reduced
    pairwise with max-plus products until one remains, then backtracking recovers the intermediate
    tags. This takes linear work and a logarithmic number of array operations, even for very long
    sequences.
    """
    n_tags = len(transitions)
    n_tokens = len(emissions)
    if not n_tokens:
        return np.zeros(0, np.int64)
    scores = transitions[:, :, None] + np.ascontiguousarray(emissions.T)
    sequence_starts = offsets[offsets < n_tokens]
    scores[:, :, sequence_starts] = scores[:1, :, sequence_starts]
    max_plus_identity = np.where(np.eye(n_tags), 0, -np.inf)[:, :, None]
    levels = []
    while (n_steps := scores.shape[2]) > 1:
        if n_steps % 2:
            scores = np.concatenate([scores, max_plus_identity], axis=2)
        left = scores[:, :, 0::2]
        right = scores[:, :, 1::2]
        levels.append((left, right, n_steps))
        scores = left[:, :1] + right[:1]
        for mid_tag in range(1, n_tags):
            np.maximum(
                scores, left[:, mid_tag, None] + right[None, mid_tag], out=scores
            )

    tags = np.array([0, scores[0, :, 0].argmax()])
    for left, right, n_steps in reversed(levels):
        pair_idx = np.arange(len(tags) - 1)
        expanded_tags = np.repeat(tags, 2)
        expanded_tags[1:-1:2] = (
            left[tags[:-1], :, pair_idx] + right[:, tags[1:], pair_idx].T
        ).argmax(axis=1)
        tags = expanded_tags[: n_steps + 1]
    return tags[1:]


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token marginal tag probabilities and expected transition counts.

    The forward and backward passes each take one step per token of the longest sequence.
    """

    def normalize_rows(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=1, keepdims=True)

    likelihoods = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    lengths = np.diff(offsets)
    indices_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
    ]
    prev_alpha = np.zeros_like(likelihoods)
    beta = np.ones_like(likelihoods)
    prev_alpha[:, 0] = 1
    for idx in indices_by_step:
        prev_alpha[idx] = normalize_rows(
            prev_alpha[idx - 1] @ exp_transitions * likelihoods[idx - 1]
        )
    for idx in reversed(indices_by_step):
        beta[idx - 1] = normalize_rows(likelihoods[idx] * beta[idx] @ exp_transitions.T)
    forward = prev_alpha @ exp_transitions
    backward = likelihoods * beta
    backward /= (forward * backward).sum(axis=1, keepdims=True)
    return forward * backward, exp_transitions * (prev_alpha.T @ backward)


def fit_linear_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 40,
    l2_penalty: float = 0.2,
    dropout: float = 0.25,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with AdaGrad and return weights of `shape` (features by tags) and transition scores.

    `features` has one row per template, holding each token's feature id. Each epoch drops out a
    random fraction of the features so that the model does not rely on any single one.
    """
    feature_ids, features = np.unique(features, return_inverse=True)
    n_tags, rng = shape[1], np.random.default_rng(0)
    observed = np.eye(n_tags)[tags]
    prev_tags = np.where(
        np.arange(len(tags)) == offsets[offsets_to_segment_ids(offsets)],
        0,
        np.roll(tags, 1),
    )
    observed_transitions = np.eye(n_tags)[prev_tags].T @ observed

    # Row layout: observed features, one placeholder for dropped-out features, then transitions.
    parameters = np.zeros((len(feature_ids) + 1 + n_tags, n_tags))
    squared_gradient_sum = np.ones_like(parameters)
    for _ in range(epochs):
        masked_features = np.where(
            rng.random(features.shape) < dropout, len(feature_ids), features
        )
        emissions = sum(
            parameters.take(template, axis=0) for template in masked_features
        )
        expected, expected_transitions = compute_marginals(
            emissions, parameters[-n_tags:], offsets
        )
        gradient = -l2_penalty * parameters
        for tag, errors in enumerate(np.ascontiguousarray((observed - expected).T)):
            gradient[:, tag] += sum(
                np.bincount(row, errors, len(parameters)) for row in masked_features
            )
        gradient[len(feature_ids)] = 0
        gradient[-n_tags:] += observed_transitions - expected_transitions
        squared_gradient_sum += gradient**2
        parameters += gradient / np.sqrt(squared_gradient_sum)

    weights = np.zeros(shape, np.float32)
    weights[feature_ids] = (1 - dropout) * parameters[: len(feature_ids)]
    return weights, parameters[-n_tags:]
