"""Prefix filtering with k-wise token signatures over extended prefixes (after Wang et al., SIGMOD 2016).

Tokens are sorted by ascending frequency and grouped into frequency classes. Each token in the rarest class is its own
signature. In class k, a signature is a combination of k tokens, which is far more selective than any single one of
them. Classes are hash-partitioned into lanes, and combinations are formed within a lane, so that the number of
signatures grows linearly with the set size.

The first k - 1 tokens of a lane complete no combination and so have no pruning power; the prefix is extended to
compensate. If two sets share no signature ending before a given token, they differ in at least as many tokens as
complete a signature before it. The remaining token count is the signature's *reach*, an upper bound on the overlap.
The prefix ends where the reach drops below the required overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa

from tallyloom.llm.word_hashes import segment_indices, mix64


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard threshold of ``percent``.

    A token's class k is one plus the number of ``class_limits`` that its frequency exceeds.
    """

    percent: int
    class_limits: tuple[int, ...]

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert shingle sets to inverted index rows of ``signature``, ``reach``, ``vertex`` and ``size``."""
        for batch in batches:
            for offset in range(0, len(batch), 100):
                shingle_sets = batch.slice(offset, 100)
                posting_arrays = [np.empty((4, 0), np.int64)]
                for vertex, size, tokens, frequencies in zip(*shingle_sets.columns):
                    tokens = tokens.values.to_numpy().view(np.uint64)
                    frequencies = frequencies.values.to_numpy()
                    for signatures, reach in self.signatures(
                        size.as_py(), tokens, frequencies
                    ):
                        posting_arrays.append(
                            np.stack(
                                np.broadcast_arrays(
                                    signatures, reach, vertex.as_py(), size.as_py()
                                )
                            )
                        )
                yield pa.record_batch(
                    list(np.hstack(posting_arrays)),
                    ["signature", "reach", "vertex", "size"],
                )

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield signatures and their reach for a set of ``size`` tokens, of which ``tokens`` also occur in other sets.

        The lane count depends on the set size, and both sets of a pair must use the same one. Sizes are therefore
        bucketed into power-of-two tiers, and signatures are generated for each tier that could hold a smaller match.
        """
        classes = np.searchsorted(self.class_limits, frequencies) + 1
        min_candidate_size = -(-self.percent * size // 100)
        for tier in range(min_candidate_size.bit_length() - 1, size.bit_length()):
            min_overlap = -(
                -self.percent
                * (size + max(min_candidate_size, 2**tier))
                // (100 + self.percent)
            )
            n_lanes = self._lanes(tier)
            arity = np.minimum(classes, self._greatest_arity(tier, n_lanes))
            lane_ids = arity * n_lanes + (tokens % n_lanes).view(np.int64)
            lane_order = np.argsort(lane_ids, kind="stable")
            lane_ranks = segment_indices(np.bincount(lane_ids))
            ends_signature = np.zeros(len(tokens), bool)
            ends_signature[lane_order] = lane_ranks >= arity[lane_order] - 1
            reach = (len(tokens) - np.cumsum(ends_signature) + 1)[lane_order]
            ends = np.flatnonzero(ends_signature[lane_order] & (reach >= min_overlap))
            for end_indices, hashes in _hash_combinations(
                tokens[lane_order] + tier, lane_ranks, ends, arity[lane_order][ends]
            ):
                yield hashes.view(np.int64), reach[end_indices]

    def _lanes(self, tier: int) -> int:
        """Return the lane count that gives about five tokens per lane for the tier's longest prefix."""
        max_prefix_length = 2 ** (tier + 1) * (100 - self.percent) / self.percent
        return max(round(max_prefix_length * 3 / 16), 1)

    def _greatest_arity(self, tier: int, n_lanes: int) -> int:
        """Return the tier's maximum k. Without a cap, small sets could overlap only in tokens that end no signature."""
        arities = range(1, len(self.class_limits) + 2)
        return max(
            k for k in arities if 100 * n_lanes * comb(k, 2) < self.percent * 2**tier
        )


def _hash_combinations(
    tokens: np.ndarray,
    lane_ranks: np.ndarray,
    end_indices: np.ndarray,
    arity: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash each combination of ``arity`` tokens that ends at one of ``end_indices``.

    ``lane_ranks`` holds each token's 0-based position within its lane.
    """
    cursors = end_indices
    hashes = tokens[end_indices]
    remaining = arity - 1
    while len(end_indices):
        yield end_indices[remaining == 0], hashes[remaining == 0]
        n_choices = np.where(remaining > 0, lane_ranks[cursors] - remaining + 1, 0)
        cursors = np.repeat(cursors, n_choices) - 1 - segment_indices(n_choices)
        hashes = mix64(np.repeat(hashes, n_choices)) + tokens[cursors]
        end_indices = np.repeat(end_indices, n_choices)
        remaining = np.repeat(remaining, n_choices) - 1
