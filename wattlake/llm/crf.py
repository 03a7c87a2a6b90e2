"""A skip-chain conditional random field, with inference by loopy belief propagation.

In addition to the linear chain of adjacent tokens, skip edges connect repeated mentions (`TokenGraph.twins`).
The skip potential penalizes label disagreement, so evidence at one mention propagates to the others. Each group
of mentions forms a star with the first mention as its hub, so any two are at most two edges apart regardless of
group size. Skip edges create cycles, so message passing is iterated until the beliefs converge.

Label 0 is the background, and all log-potentials are relative to it.
"""

from dataclasses import dataclass

import numpy as np

from wattlake.llm.fitting import Rprop

# Each sweep propagates evidence one token along the chain and to all repeated mentions. Iteration stops when no
# belief changes by more than the tolerance. Beliefs can oscillate indefinitely on cycles, so sweeps are capped.
_TOLERANCE = 1e-4
_MAX_SWEEPS = 200

# These bounds on the log-potentials keep products of messages within float32 range.
_MAX_UNARY_GAP = 30.0
_MAX_CHAIN_WEIGHT = 4.0
_MAX_SKIP_WEIGHT = 14.0

_PENALTY = 0.03


@dataclass(frozen=True)
class TokenGraph:
    """The graph over the concatenated tokens of several texts."""

    features: np.ndarray
    """Feature indices, with one row per feature template and one column per token."""
    breaks: np.ndarray
    """Indices of the tokens that have no chain edge to the next token."""
    twins: np.ndarray
    """Token indices of the repeated mentions, ordered by group."""
    groups: np.ndarray
    """The group of each mention. Skip edges connect a group's first mention, its hub, to each of the others."""

    @property
    def skips(self) -> np.ndarray:
        """The skip edges as indices into `twins`, with hubs in the first row and leaves in the second."""
        _, starts, sizes = np.unique(self.groups, return_index=True, return_counts=True)
        return np.stack(
            [starts.repeat(sizes - 1), np.delete(np.arange(len(self.groups)), starts)]
        )


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF. `weights` stacks the transition, skip-edge and feature weights, with one column per label."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 60,
    ) -> "SkipChainCrf":
        """Maximize the L2-regularized likelihood, using beliefs as marginals. `shape` is (n_features, n_labels)."""
        n_features, n_labels = shape
        model = cls(np.zeros((2 * n_labels + n_features, n_labels), np.float32))
        gradient = cls(np.zeros_like(model.weights))
        (chain, skip, _), (chain_gradient, skip_gradient, unary_gradient) = (
            model.tables,
            gradient.tables,
        )
        off_diagonal = 1 - np.eye(n_labels)
        skip[:] = -0.75 * _MAX_SKIP_WEIGHT * off_diagonal
        prior = model.weights.copy()
        targets = np.eye(n_labels, dtype=np.float32).take(labels, axis=1)
        chain_edges = (
            np.delete(np.arange(len(labels) - 1), graph.breaks) + np.arange(2)[:, None]
        )
        chain_targets, skip_targets = (
            [targets[:, nodes] for nodes in edges]
            for edges in (chain_edges, graph.twins[graph.skips])
        )
        optimizer = Rprop(model.weights, first_step=0.2, max_step=0.5)
        for _ in range(steps):
            scores, mention_weights, scales = model._scores(graph)
            beliefs, chain_messages, skip_cavities = model._propagate(
                graph, scores, mention_weights
            )
            chain_cavities = [
                (beliefs / messages)[:, nodes]
                for messages, nodes in zip(chain_messages, chain_edges)
            ]
            chain_gradient[1:, 1:] = _pairwise_gradient(
                chain, chain_cavities, chain_targets
            )[1:, 1:]
            errors = _pairwise_gradient(skip, skip_cavities, skip_targets)
            skip_gradient[:] = (errors + errors.T) * off_diagonal
            errors = beliefs - targets
            errors[:, graph.twins] *= scales
            error_indices = np.flatnonzero(np.abs(errors).max(axis=0) > 1e-5)
            features = graph.features[:, error_indices]
            for label in range(1, n_labels):
                tiled_errors = np.tile(errors[label, error_indices], len(features))
                unary_gradient[:, label] = np.bincount(
                    features.ravel(), tiled_errors, n_features
                )
            optimizer.step(gradient.weights + _PENALTY * (model.weights - prior))
            chain.clip(-_MAX_CHAIN_WEIGHT, _MAX_CHAIN_WEIGHT, out=chain)
            skip.clip(-_MAX_SKIP_WEIGHT, 0, out=skip)
        return model

    @property
    def tables(self) -> list[np.ndarray]:
        """Views into `weights` for the chain, skip-edge and feature log-potentials."""
        return np.split(self.weights, self.weights.shape[1] * np.array([1, 2]))

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probabilities, with one row per label and one column per token."""
        return self._propagate(graph, *self._scores(graph)[:2])[0]

    def _scores(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unary log-potentials, each mention's weight, and the scale factors applied to its potentials.

        If any mention in a group supports a label, the group's negative evidence for it is down-weighted. A name
        is introduced once and then repeated without context, and the repeats must not outweigh the introduction.
        Together they count as a single mention, or not at all if a mention supports the label on its own.
        """
        chain, _, unary = self.tables
        scores = sum(
            unary.take(feature_ids, axis=0) for feature_ids in graph.features
        ).T.copy()
        _, starts, sizes = np.unique(
            graph.groups, return_index=True, return_counts=True
        )
        mention_scores = scores[:, graph.twins]
        group_max = np.maximum.reduceat(mention_scores, starts, axis=1).repeat(
            sizes, axis=1
        )
        # Add the self-transition weight: the second word of a name only supports the label given the first.
        is_supported = group_max + np.maximum(chain.diagonal(), 0)[:, None] > 0
        mention_weights = np.where(is_supported, 1 / (sizes - 1).repeat(sizes), 1)
        scales = np.select(
            [(mention_scores >= 0) | ~is_supported, group_max > 0],
            [1, 0],
            mention_weights / 2,
        )
        scores[:, graph.twins] *= scales
        return scores, mention_weights, scales

    def _propagate(
        self, graph: TokenGraph, scores: np.ndarray, mention_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Run belief propagation, returning beliefs, chain messages from the right and left, and skip cavities."""
        chain, skip = map(np.exp, self.tables[:2])
        evidence = _stable_exp(scores)
        mention_scores = scores.take(graph.twins, axis=1)
        skip_edges = graph.skips
        chain_messages = np.ones((2, *evidence.shape), np.float32)
        beliefs = np.zeros_like(evidence)
        for _ in range(_MAX_SWEEPS):
            _pass_chain_messages(chain_messages, evidence, chain, graph.breaks)
            log_chain_messages = np.log(
                chain_messages.take(graph.twins, axis=2).prod(axis=0), dtype=float
            )
            # Down-weight negative evidence from chain neighbours too, or it would grow with the number of mentions.
            local_scores = mention_scores + (mention_weights - 1) * np.minimum(
                log_chain_messages - log_chain_messages[0], 0
            )
            log_skip_messages, cavities = _pass_hub_messages(
                _stable_exp(local_scores + log_chain_messages), skip, *skip_edges
            )
            evidence[:, graph.twins] = _stable_exp(local_scores + log_skip_messages)
            previous_beliefs = beliefs
            beliefs = _normalize_columns(evidence * chain_messages.prod(axis=0))
            if np.abs(beliefs - previous_beliefs).max(initial=0) < _TOLERANCE:
                break
        return beliefs, chain_messages, cavities


def _pass_chain_messages(
    messages: np.ndarray,
    evidence: np.ndarray,
    potentials: np.ndarray,
    breaks: np.ndarray,
) -> None:
    """Advance the forward and backward chain messages by one edge, in place."""
    from_next, from_previous = messages
    from_next[:, :-1] = _normalize_columns(potentials @ (evidence * from_next))[:, 1:]
    from_previous[:, 1:] = _normalize_columns(
        potentials.T @ (evidence * from_previous)
    )[:, :-1]
    from_next[:, breaks] = from_previous[:, breaks + 1] = 1


def _pass_hub_messages(
    evidence: np.ndarray, potentials: np.ndarray, hubs: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pass messages from leaves to hubs and back, returning each mention's summed log-messages and the cavities."""
    leaf_cavities = evidence.take(leaves, axis=1)
    log_to_hub = np.log(potentials @ leaf_cavities)
    log_incoming = np.array(
        [np.bincount(hubs, row, evidence.shape[1]) for row in log_to_hub], float
    )
    hub_cavities = _stable_exp(
        (np.log(evidence) + log_incoming).take(hubs, axis=1) - log_to_hub
    )
    log_incoming[:, leaves] = np.log(potentials.T @ hub_cavities)
    return log_incoming, [hub_cavities, leaf_cavities]


def _stable_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(logits - logits.max(axis=0), -_MAX_UNARY_GAP))


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    matrix *= 1 / matrix.sum(axis=0)
    return matrix


def _pairwise_gradient(
    weights: np.ndarray, cavities: list[np.ndarray], targets: list[np.ndarray]
) -> np.ndarray:
    """Return expected minus observed label-pair counts, given the `cavities` and `targets` at both ends of each edge.

    A cavity is the belief at one end of an edge, excluding the message from the other end.
    """
    potentials, (first, second) = np.exp(weights), cavities
    normalizers = (first * (potentials @ second)).sum(axis=0)
    return potentials * (first / normalizers @ second.T) - targets[0] @ targets[1].T
