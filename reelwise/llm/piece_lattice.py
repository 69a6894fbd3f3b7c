"""Segmentation lattice for a batch of texts, with Gumbel-perturbed A* search for sampling paths."""

import heapq
from dataclasses import dataclass, field
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from reelwise.llm import arrays
from reelwise.llm.piece_vocabulary import PieceVocabulary

# UTF-8 sequence length indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10]).astype(
    np.int8
)

_END = 0
_STEPS_PER_BATCH = 256

# Upper bound on Gumbel noise generated from 53 random bits.
_MAX_GUMBEL_NOISE = 45


class Lattice:
    """Lattice whose arcs are pieces. A path's weight is the product of their probabilities raised to `alpha`.

    Texts are split into segments (mostly words) at boundaries no piece can cross, and nodes are built once
    per distinct segment. Node 0 ends every segment. Node `n` has outgoing arcs `first_arc[n]:first_arc[n + 1]`.
    `log_prob` is an arc's log-probability given its source node, marginalised exactly over all continuations.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        data, self._offsets = arrays.flatten_bytes(vocabulary.normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.can_adjoin.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self._offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(data, self._cuts).dictionary_encode()

        distinct, offsets = arrays.flatten_bytes(segments.dictionary)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(distinct))
        node_ids = np.empty(len(distinct), np.intp)
        order = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        node_ids[order] = np.arange(1, len(distinct) + 1)
        self._entries = node_ids[offsets[:-1]][segments.indices.to_numpy()]
        self._lay_arcs(
            _with_fallback(
                vocabulary, distinct, list(vocabulary.matches(distinct, bytes_left))
            ),
            node_ids,
            bytes_left,
        )
        self._weigh_arcs(
            alpha * vocabulary.log_probs[self.piece], np.append(0, bytes_left[order])
        )

    def arcs_from(self, node: int) -> range:
        """Return the indices of a node's outgoing arcs."""
        return range(self.first_arc[node], self.first_arc[node + 1])

    def draw_paths(self, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample one path per text from its seed, encoded as the arc starting at each byte (-1 if none)."""
        segment_offsets = np.searchsorted(self._cuts, self._offsets)
        rows = arrays.parent_indices(segment_offsets)
        seeds = arrays.random_bits(
            seeds[rows], np.arange(len(rows)) - segment_offsets[rows]
        )
        nodes = self._entries
        positions = self._cuts[:-1]
        path_arcs = np.full(self._offsets[-1], -1, np.int32)
        for step in count():
            if not len(nodes):
                return np.split(path_arcs, self._offsets[1:-1])
            arcs = self.first_arc[nodes]
            residual = (arrays.random_bits(seeds, step) >> 11).view(
                np.int64
            ) * 2.0**-53 - self._chance[arcs]
            pending = np.flatnonzero(residual >= 0)
            residual = residual[pending]
            candidates = arcs[pending]
            while len(pending):
                arcs[pending] = candidates = candidates + 1
                residual -= self._chance[candidates]
                active = np.flatnonzero(residual >= 0)
                pending = pending[active]
                residual = residual[active]
                candidates = candidates[active]
            path_arcs[positions], nodes = arcs, self.target[arcs]
            active = np.flatnonzero(nodes != _END)
            nodes = nodes[active]
            positions = positions[active] + self.length[arcs[active]]
            seeds = seeds[active]

    def _lay_arcs(
        self, layers: list[tuple], node_ids: np.ndarray, bytes_left: np.ndarray
    ) -> None:
        """Build the arc arrays, ordered by source node, longest first. Start offsets are unique within a layer."""
        sources = np.concatenate([node_ids[starts] for _, starts, _ in layers])
        self.first_arc = arrays.lengths_to_offsets(
            np.bincount(sources, minlength=len(node_ids) + 1)
        )
        self.source = arrays.parent_indices(self.first_arc)
        self.piece, self.length, self.target = (
            np.empty(len(sources), dtype) for dtype in (np.int32, np.int16, np.intp)
        )
        next_slot = self.first_arc[node_ids]
        for length, starts, pieces in reversed(layers):
            arcs = next_slot[starts]
            next_slot[starts], self.piece[arcs], self.length[arcs] = (
                arcs + 1,
                pieces,
                length,
            )
            self.target[arcs] = np.where(
                bytes_left[starts] == length,
                _END,
                node_ids.take(starts + length, mode="clip"),
            )

    def _weigh_arcs(self, weights: np.ndarray, bytes_left: np.ndarray) -> None:
        """Run the backward pass, vectorised over nodes at the same distance from the end of their segment."""
        nodes = np.flatnonzero(np.diff(self.first_arc))
        log_beta = np.zeros(len(bytes_left))
        for low, high in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(bytes_left[nodes])), len(nodes)]
        ):
            first_arcs = self.first_arc[nodes[low:high]]
            arcs = slice(first_arcs[0], self.first_arc[nodes[high - 1] + 1])
            weights[arcs] += log_beta[self.target[arcs]]
            log_beta[nodes[low:high]] = np.logaddexp.reduceat(
                weights[arcs], first_arcs - first_arcs[0]
            )
        self.log_prob = weights - log_beta[self.source]
        # Each node's last arc absorbs any probability mass lost to rounding.
        self._chance = np.exp(self.log_prob)
        self._chance[self.first_arc[nodes + 1] - 1] = np.inf


@dataclass(order=True)
class _Branch:
    """Paths that start with `prefix` and avoid the `excluded` arcs; `cost` is their negated best perturbed score."""

    cost: float
    prefix: list[int] = field(compare=False)
    excluded: list[int] = field(compare=False)


class GumbelSearch:
    """A* sampling (Maddison, Tarlow and Minka, 2014) of one text's paths, without replacement.

    Each path's log-probability is perturbed by Gumbel noise, and paths are emitted best first. The
    noise is sampled top-down, so the priority queue holds each branch's exact best perturbed score and
    the search never backtracks: a branch's best path is simply a random sample from that branch.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self._lattice = lattice
        self._rng = np.random.default_rng(seed)
        self._agenda = [_Branch(-self._rng.gumbel(), [], [])]

    @property
    def best_left(self) -> float:
        """Highest perturbed score among the paths not yet emitted, or -inf if none remain."""
        return -self._agenda[0].cost if self._agenda else -np.inf

    def emit(
        self, random_path: np.ndarray, still_needed: int
    ) -> tuple[np.ndarray, float, float]:
        """Return the next path's ids, log-probability and perturbed score, using a fresh `random_path` for its suffix."""
        lattice = self._lattice
        branch = heapq.heappop(self._agenda)
        deviation, alt_arcs = (
            self._turn_off(branch.excluded) if branch.excluded else ([], None)
        )
        prefix = np.array(branch.prefix + deviation, np.intp)
        suffix = random_path[lattice.length[prefix].sum() :]
        path = np.concatenate([prefix, suffix.compress(suffix >= 0)])
        log_probs = lattice.log_prob.take(path)

        for step, score in self._best_exits(
            path, log_probs, len(branch.prefix), alt_arcs, still_needed
        ):
            excluded = [
                path[step],
                *(branch.excluded if step == len(branch.prefix) else []),
            ]
            heapq.heappush(
                self._agenda,
                _Branch(
                    np.logaddexp(branch.cost, -score), path[:step].tolist(), excluded
                ),
            )
        return lattice.piece.take(path), log_probs.sum(), -branch.cost

    def _turn_off(self, excluded: list[int]) -> tuple[list[int], list[int]]:
        """Sample arcs to the segment's end, avoiding `excluded`. Also return the first step's unused alternatives."""
        lattice, deviation = self._lattice, []
        candidates = first_arcs = [
            arc
            for arc in lattice.arcs_from(lattice.source[excluded[0]])
            if arc not in excluded
        ]
        while candidates:
            deviation.append(
                max(
                    candidates,
                    key=lambda arc: lattice.log_prob[arc] + self._rng.gumbel(),
                )
            )
            candidates = lattice.arcs_from(lattice.target[deviation[-1]])
        return deviation, [arc for arc in first_arcs if arc != deviation[0]]

    def _best_exits(
        self,
        path: np.ndarray,
        log_probs: np.ndarray,
        start: int,
        alt_arcs: list[int] | None,
        k: int,
    ) -> list[tuple[int, float]]:
        """Return the top `k` branch points of `path` from `start` onward, as (step, perturbed score) pairs.

        Prefix probability decreases along the path, so early stopping can usually skip the later steps.
        """
        top_k = []
        prefix_log_prob = log_probs[:start].sum()
        for offset in range(start, len(path), _STEPS_PER_BATCH):
            batch = log_probs[offset : offset + _STEPS_PER_BATCH]
            alt_probs = -np.expm1(batch)
            if offset == start and alt_arcs is not None:
                alt_probs[0] = np.exp(self._lattice.log_prob[alt_arcs]).sum()
            steps, cumulative = alt_probs.nonzero()[0], prefix_log_prob + batch.cumsum()
            scores = (cumulative - batch)[steps] + np.log(
                alt_probs[steps] / self._rng.standard_exponential(len(steps))
            )
            top_k += [
                (offset + steps[idx], scores[idx]) for idx in scores.argsort()[-k:]
            ]
            top_k = sorted(top_k, key=lambda candidate: candidate[1])[-k:]
            prefix_log_prob = cumulative[-1]
            if len(top_k) == k and prefix_log_prob + _MAX_GUMBEL_NOISE < top_k[0][1]:
                break
        return top_k


def _with_fallback(
    vocabulary: PieceVocabulary, data: np.ndarray, layers: list[tuple]
) -> list[tuple]:
    """Add arcs for out-of-vocabulary characters, using byte fallback if available and the unknown piece otherwise."""
    widths = _CHARACTER_BYTES[data]
    is_unknown = widths > 0
    for length, starts, _ in layers:
        is_unknown[starts[widths[starts] == length]] = False
    starts = np.flatnonzero(is_unknown)
    if vocabulary.byte_ids is None:
        return [(widths[starts], starts, vocabulary.unknown_id), *layers]
    starts = arrays.concat_ranges(starts, widths[starts])
    return [(1, starts, vocabulary.byte_ids[data[starts]]), *layers]
