"""Convert source weights to token quotas, and allocate those quotas across membership patterns.

Both steps operate on the totals aggregated by ``mixing``: one number per source or pattern.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-token cost increases during each epoch over a pattern.
COST_STEPS_PER_EPOCH = 16


def allocate_quotas(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, redistributing any excess over a source's cap to the other sources by weight."""
    exact_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    quotas = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        quotas[source] = min(
            Fraction(caps[source]), total * exact_weights[source] / remaining_weight
        )
        total -= quotas[source]
        remaining_weight -= exact_weights[source]
    return quotas


def route_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter]:
    """Return the number of tokens each source receives from each pattern in a min-cost max-flow.

    A pattern can supply up to ``max_epochs`` times its size to any of its sources, at a per-token cost that increases
    with usage. All other edges have zero cost, so the successive shortest paths are those that start from the
    cheapest cost step of any pattern that is still available.
    """
    inflows = {source: Counter() for source in quotas}
    deficits = dict(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern in list(supplied):
            while (
                residual := sizes[pattern] * step // COST_STEPS_PER_EPOCH
                - supplied[pattern]
            ):
                if not (path := _augmenting_path(pattern, inflows, deficits)):
                    del supplied[pattern]
                    break
                back_edges = [
                    (other, source) for (_, source), (other, _) in zip(path, path[1:])
                ]
                flow = min(
                    residual,
                    deficits[path[-1][1]],
                    *(inflows[source][other] for other, source in back_edges),
                )
                for supplier, source in path:
                    inflows[source][supplier] += flow
                for other, source in back_edges:
                    inflows[source][other] -= flow
                deficits[path[-1][1]] -= flow
                supplied[pattern] += flow
    return {source: +pattern_flows for source, pattern_flows in inflows.items()}


def _augmenting_path(
    start: Pattern, inflows: Mapping[Source, Counter], deficits: Mapping[Source, int]
) -> list[tuple[Pattern, Source]]:
    """Find a path to a source with unmet quota by breadth-first search, or return an empty list.

    In each (pattern, source) step, the pattern supplies the source, which frees capacity in the next step's pattern.
    """
    queue = deque([(start, [])])
    seen_sources = set()
    seen_patterns = {start}
    while queue:
        pattern, prefix = queue.popleft()
        for source in pattern:
            if source in seen_sources:
                continue
            seen_sources.add(source)
            path = [*prefix, (pattern, source)]
            if deficits[source]:
                return path
            suppliers = [
                other
                for other, tokens in inflows[source].items()
                if tokens and other not in seen_patterns
            ]
            seen_patterns.update(suppliers)
            queue.extend((other, path) for other in suppliers)
    return []
