"""Mix overlapping sources according to target weights.

A document may belong to several sources, but its words should count towards only one. Documents are aggregated by
membership pattern, a min-cost flow allocates words from each pattern to each source, and whole documents are then
sampled from each pattern in a seeded order. The cost increases with each epoch, so repetition is spread evenly.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyloom.llm.corpus import (
    document_key,
    to_keyed_rows,
    deduplicate_keyed_rows,
    null_to_empty,
    materialize,
    word_count,
)
from tallyloom.llm.token_flow import Pattern, Source, route_tokens, allocate_quotas
from tallyloom.operators.partitioning import get_shuffle_partitions

# The first pass samples documents until one doesn't fit; later passes continue with those that fit the remaining gap.
FILL_PASSES = 3
_SLICES_PER_TASK = 16
_BITS_PER_LEVEL = 8


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` copies per document.

    ``weights`` is either a mapping from source to weight, where omitted sources get no allocation, or a sequence that
    is cycled over the sources in code point order, nulls last. Exceeding ``max_patterns`` membership patterns raises
    an error, which bounds the size of the flow network and of all broadcast data.
    """

    weights: Mapping[Source, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    max_patterns: int = 100_000


@dataclass(frozen=True)
class MixPlan:
    """Source sizes, targets and flows in words, plus a ``selection`` DataFrame with one row per input row.

    ``selection`` has ``doc_id``, the document key ``doc``, the sorted ``sources`` with their ``source_sizes`` and
    ``targets``, the ``size`` in words, and the number of ``copies`` to include in the mix.
    """

    source_sizes: dict[Source, int]
    targets: dict[Source, Fraction]
    flows: dict[Source, Counter]
    selection: DataFrame


def plan_mix(
    documents: DataFrame, config: MixConfig = MixConfig(), source: str = "source"
) -> MixPlan:
    """Compute how many copies of each document to include. The ``source`` column holds a name or an array of names.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. If
    sources overlap too much to meet all targets, they get as much as can be routed. Documents are never split, so a
    pattern's output may differ from its allocation by less than one document.

    Null is treated as a regular source, but a null or empty array means the document has no source. Documents with no
    source or no words are never selected. Duplicate rows count separately. Results are deterministic regardless of
    input partitioning.
    """
    sources = _sources(documents, source, col(source))
    rows = documents.select(
        "doc_id",
        document_key().alias("doc"),
        sources,
        word_count(null_to_empty("text")).alias("size"),
    ).withColumn("row", monotonically_increasing_id())
    rows = materialize(rows)

    pattern_sizes = _pattern_sizes(rows, config.max_patterns)
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = config.weights
    if not isinstance(weights, Mapping):
        weights = dict(zip(sorted(source_sizes, key=_null_last), cycle(weights)))
    caps = {name: config.max_epochs * size for name, size in source_sizes.items()}
    targets = allocate_quotas(
        Fraction(config.share) * sum(pattern_sizes.values()), weights, caps
    )
    flows = route_tokens(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        config.max_epochs,
    )

    epoch_plan = documents.sparkSession.createDataFrame(
        _plan_epochs(pattern_sizes, source_sizes, targets, flows)
    )
    rows = rows.join(broadcast(epoch_plan), "sources")
    sampled_rows = _sample_rows(rows, config.seed).withColumn("is_drawn", lit(True))
    adjustment = when(col("is_drawn"), col("direction")).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + adjustment).otherwise(0)
    selection = rows.join(sampled_rows, "row", "left").select(
        "doc_id",
        "doc",
        "sources",
        "source_sizes",
        "targets",
        "size",
        copies.alias("copies"),
    )
    return MixPlan(dict(source_sizes), targets, flows, selection)


def mix_documents(
    documents: DataFrame, config: MixConfig = MixConfig(), source: str = "source"
) -> DataFrame:
    """Return each document, with all input columns, repeated as many times as ``plan_mix`` specifies."""
    selected = (
        plan_mix(documents, config, source)
        .selection.filter("copies > 0")
        .select("doc", "sources", "copies")
    )
    rows = to_keyed_rows(documents).withColumn(
        "sources", _sources(documents, source, col("row")[source])
    )
    mixed = deduplicate_keyed_rows(rows, "doc", "sources").join(
        selected, ["doc", "sources"]
    )
    return mixed.withColumn("copy", explode(sequence(lit(1), "copies"))).select("row.*")


def _sources(documents: DataFrame, name: str, column: Column) -> Column:
    names = (
        column
        if isinstance(documents.schema[name].dataType, ArrayType)
        else array(column)
    )
    return coalesce(
        array_sort(array_distinct(names.cast("array<string>"))), array()
    ).alias("sources")


def _null_last(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _pattern_sizes(rows: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    totals = (
        rows.groupBy("sources").agg(F.sum("size")).limit(max_patterns + 1).collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(f"more than {max_patterns} membership patterns")
    totals.sort(key=lambda row: [_null_last(name) for name in row.sources])
    return {tuple(sources): size for sources, size in totals}


def _plan_epochs(
    pattern_sizes: Mapping[Pattern, int],
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    flows: Mapping[Source, Counter],
) -> pa.Table:
    """Round each pattern's allocation to whole ``epochs``, with the remainder as ``gap`` and its sign as ``direction``.

    At most half of a pattern then has to be sampled for addition or removal, leaving ample documents to fill the gap.
    """
    allocated = Counter()
    for pattern_flows in flows.values():
        allocated.update(pattern_flows)
    epochs = [
        round(Fraction(allocated[pattern], size or 1))
        for pattern, size in pattern_sizes.items()
    ]
    gaps = [
        allocated[pattern] - n_epochs * size
        for n_epochs, (pattern, size) in zip(epochs, pattern_sizes.items())
    ]
    return pa.table(
        {
            "sources": pa.array(list(pattern_sizes), pa.list_(pa.string())),
            "pattern": pa.array(range(len(pattern_sizes)), pa.int32()),
            "source_sizes": pa.array(
                [[source_sizes[name] for name in pattern] for pattern in pattern_sizes],
                pa.list_(pa.int64()),
            ),
            "targets": pa.array(
                [
                    [float(targets[name]) for name in pattern]
                    for pattern in pattern_sizes
                ],
                pa.list_(pa.float64()),
            ),
            "epochs": pa.array(epochs, pa.int64()),
            "gap": pa.array([abs(gap) for gap in gaps], pa.int64()),
            "direction": pa.array([1 if gap > 0 else -1 for gap in gaps], pa.int64()),
        }
    )


def _sample_rows(rows: DataFrame, seed: int) -> DataFrame:
    """Sample documents to fill each pattern's gap and return their ``row`` IDs."""
    sort_key = xxhash64(lit(seed), "doc")
    candidates = rows.filter("size > 0").select(
        "row", "pattern", "size", "gap", sort_key.alias("lot")
    )
    samples = []
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    for _ in range(FILL_PASSES):
        running_totals = materialize(
            _with_running_total(candidates.filter("size <= gap"), slice_bits)
        )
        selected = running_totals.filter("total <= gap")
        gaps = selected.groupBy("pattern").agg(
            F.min(col("gap") - col("total")).alias("gap")
        )
        candidates = (
            running_totals.filter("total > gap")
            .drop("gap", "total")
            .join(broadcast(gaps), "pattern")
        )
        samples.append(selected.select("row"))
    return reduce(DataFrame.union, samples)


def _with_running_total(rows: DataFrame, slice_bits: int) -> DataFrame:
    """Add ``total``, the cumulative sum of ``size`` within each pattern, ordered by the sort key ``lot``.

    Each pattern is partitioned into slices by the leading bits of the sort key, so a large pattern is spread over all
    tasks. The starting offset of each slice is computed recursively with fewer bits.
    """
    if slice_bits <= 0:
        return rows.withColumn(
            "total",
            F.sum("size").over(Window.partitionBy("pattern").orderBy("lot", "row")),
        )
    rows = rows.withColumn("slice", col("lot").bitwiseAND(-1 << 64 - slice_bits))
    slices = rows.groupBy("pattern", col("slice").alias("lot"))
    slices = slices.agg(F.sum("size").alias("size"), F.min("row").alias("row"))
    slice_totals = _with_running_total(slices, slice_bits - _BITS_PER_LEVEL)
    rows_with_offset = rows.join(
        slice_totals.selectExpr("pattern", "lot AS slice", "total - size AS before"),
        ["pattern", "slice"],
    )
    slice_window = Window.partitionBy("pattern", "slice").orderBy("lot", "row")
    return rows_with_offset.withColumn(
        "total", col("before") + F.sum("size").over(slice_window)
    ).drop("slice", "before")
