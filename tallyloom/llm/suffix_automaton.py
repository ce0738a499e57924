"""Suffix automaton over a small set of word sequences (Blumer et al., TCS 1985), with matching statistics."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest string length and longest repeated suffix length."""

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    repeated: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[Sequence[bytes], int]]) -> "SuffixAutomaton":
        """Build the automaton in linear time from (words, occurrence count) pairs."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        counts = [0]
        last = 0
        for separator, (words, occurrences) in enumerate(passages):
            for word in (*words, separator):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                counts.append(occurrences)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                counts.append(0)
                links[target] = links[last] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
        return cls(edges, links, lengths, _repeated_lengths(links, lengths, counts))

    def matching_statistics(
        self, words: Iterable[bytes], is_indexed: bool
    ) -> Iterator[int]:
        """Yield, for each word, the length of the longest match ending there that occurs elsewhere in the automaton.

        Set ``is_indexed`` if ``words`` is one of the automaton's own passages. A match must then occur at least
        twice, which excludes self-matches.
        """
        edges, links, lengths, repeated = self
        state = length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            yield min(length, repeated[state]) if is_indexed else length


def _repeated_lengths(
    links: list[int], lengths: list[int], counts: list[int]
) -> list[int]:
    states_by_length = sorted(range(1, len(links)), key=lengths.__getitem__)
    for state in reversed(states_by_length):
        counts[links[state]] += counts[state]
    repeated = [0] * len(links)
    for state in states_by_length:
        repeated[state] = (
            lengths[state] if counts[state] > 1 else repeated[links[state]]
        )
    return repeated
