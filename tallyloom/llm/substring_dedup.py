"""Deduplicate substrings by streaming documents through the suffix automata of reference shards.

The corpus is matched against itself, so streaming all of it through every shard would take quadratic time. Instead,
each span of text is routed to the one shard that can contain its duplicates:

1. A window's *anchor* is its minimizer (its smallest n-gram hash), so identical windows have the same anchor. A window
   whose anchor occurs nowhere else is pruned.
2. All windows with the same anchor go to the shard of one of its occurrences. Adjacent windows usually map to the same
   shard and are merged into one *passage*.
3. A suffix automaton is built from each shard's passages. A passage's matching statistics against it give the maximal
   spans that occur elsewhere. The most heavily used automata are broadcast, up to a fixed budget; the others are
   built in the tasks that their passages are shuffled to.

A hot anchor would cause severe shard skew. Its passages are routed again with whole windows as anchors, after which
the reference needs only two occurrences of each window. Shard size therefore depends only on the parameters. Hashes
are used only for routing: a word is removed only where an automaton has matched the actual words.
"""

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.corpus import (
    WORD,
    document_key,
    null_to_empty,
    materialize,
    materialize_with_cleanup,
    word_count,
)
from tallyloom.llm.spans import merge_runs
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tallyloom.llm.word_hashes import (
    segment_indices,
    hash_grams,
    hash_words,
    split_batches,
)
from tallyloom.operators.partitioning import prepare_for_skew_join, spread

_KEY_TYPE = "STRUCT<id: BIGINT, hash: BIGINT>"
_SPANS_SCHEMA = f"doc {_KEY_TYPE}, start INT, end INT"
# Long texts are split across shards, one for every this many windows.
_WINDOWS_PER_SHARD = 4096


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings for sharding. None of them affects the result.

    ``gram`` is the anchor length in words, and ``max_occurrences`` is the highest anchor frequency at which all of an
    anchor's passages are added to the reference. Automata totalling at most ``broadcast_words`` words are broadcast.
    Every other shard is replicated once per ``block_words`` words streamed through it.
    """

    gram: int = 16
    max_occurrences: int = 8
    broadcast_words: int = 200_000
    block_words: int = 1_000_000


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 35,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs at another position in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (0-based word
    offsets, end exclusive) and the remaining ``text``, in which each word keeps its trailing whitespace.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including the
    first, and windows are evaluated on the original input. A duplicate row counts as another occurrence. A null text
    stays null and has no words.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = documents.select(
        document_key().alias("doc"),
        null_to_empty("text").alias("text"),
        lit(1).alias("copies"),
    )
    sharding = replace(sharding, gram=min(sharding.gram, min_words))
    repeated_spans = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _merge_spans(_find_repeated_spans(texts, min_words, sharding)),
    )
    joined = documents.select("doc_id", document_key().alias("doc"), "text").join(
        repeated_spans, "doc", "left"
    )
    spans = coalesce("spans", array())
    return joined.withColumn(
        "words", when(col("spans").isNotNull(), _extract(rf"{WORD}\s*"))
    ).select(
        "doc_id",
        coalesce(array_size("words"), word_count(null_to_empty("text"))).alias(
            "n_words"
        ),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        spans.alias("spans"),
        coalesce(array_join(_outside(col("words"), col("spans")), ""), "text").alias(
            "text"
        ),
    )


def _extract(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _outside(words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.size(words))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` per ``doc``. Spans cover distinct windows, so they are never nested."""
    merged = merge_runs(
        col("spans"),
        lambda previous, span: span["start"] <= previous["end"],
        lambda first, last: first.withField("end", last["end"]),
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return (
        spans.groupBy("doc")
        .agg(sorted_spans.alias("spans"))
        .withColumn("spans", merged)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping spans covering the repeated windows of ``texts``. A row counts ``copies`` times."""
    passages = materialize(
        _extract_passages(
            texts, materialize(_route_windows(texts, window, sharding)), window
        )
    )
    spans = materialize(
        _match_passages(passages.filter("shard IS NOT NULL"), window, sharding)
    )
    skewed = passages.filter("shard IS NULL")
    if skewed.isEmpty():
        return spans
    join_key = struct(xxhash64("text").alias("id"), xxhash64(md5("text")).alias("hash"))
    distinct = (
        skewed.groupBy("text")
        .agg(F.sum("copies").alias("copies"))
        .select(join_key.alias("doc"), "text", "copies")
    )
    passage_spans = _find_repeated_spans(
        materialize(distinct), window, replace(sharding, gram=window)
    ).withColumnRenamed("doc", "key")
    joined = skewed.select("doc", "offset", join_key.alias("key")).join(
        passage_spans, "key"
    )
    return spans.union(
        joined.select("doc", col("offset") + col("start"), col("offset") + col("end"))
    )


def _route_windows(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return per-``doc`` ``routes`` that map windows ``first`` to ``last`` to a shard, or to null for hot anchors."""
    schema = f"doc {_KEY_TYPE}, copies BIGINT, anchors ARRAY<STRUCT<anchor: BIGINT, first: INT, last: INT>>"
    anchors = materialize(
        texts.mapInArrow(
            partial(_find_anchors, window=window, gram=sharding.gram), schema
        )
    )
    source_shard = xxhash64("doc", floor(col("first") / _WINDOWS_PER_SHARD))
    anchors = anchors.select("doc", "copies", inline("anchors")).withColumn(
        "host", source_shard
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"),
        F.min("host").alias("home"),
        F.max("host").alias("witness"),
    )
    if sharding.gram == window:
        shard = col("home")
        is_reference = source_shard.isin(col("home"), col("witness"))
    else:
        shard = when(col("occurrences") <= sharding.max_occurrences, col("home"))
        is_reference = lit(True)
    route = struct(
        "first",
        "last",
        struct(shard.alias("shard"), is_reference.alias("is_reference")).alias("to"),
    )
    repeated = anchors.drop("host").join(
        prepare_for_skew_join(anchor_stats.filter("occurrences > 1")), "anchor"
    )
    merged = merge_runs(
        col("routes"),
        lambda previous, current: (current["first"] == previous["last"] + 1)
        & (current["to"] == previous["to"]),
        lambda first, last: first.withField("last", last["last"]),
    )
    return (
        repeated.groupBy("doc")
        .agg(sort_array(collect_set(route)).alias("routes"))
        .withColumn("routes", merged)
    )


def _extract_passages(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract the ``text`` of each route, with its ``size`` in words and its ``offset`` in the ``doc``."""
    routed = texts.join(routes, "doc").withColumn("words", _extract(WORD))
    size = col("last") - col("first") + window
    return routed.select("doc", "copies", "words", inline("routes")).select(
        "doc",
        "copies",
        "to.*",
        col("first").alias("offset"),
        size.alias("size"),
        array_join(F.slice("words", col("first") + 1, size), " ").alias("text"),
    )


def _match_passages(
    passages: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Match each passage against the suffix automaton of its shard."""
    reference_size = F.sum(when(col("is_reference"), col("size")))
    shard_stats = materialize(
        passages.groupBy("shard").agg(
            reference_size.alias("held"), F.sum("size").alias("streamed")
        )
    )
    is_hot_shard = col("shard").isin(
        _busiest_shards(shard_stats, window, sharding.broadcast_words)
    )

    hot_passages = passages.filter(is_hot_shard).withColumn("block", lit(0))
    references = spread(
        hot_passages.filter("is_reference"), ["shard"]
    ).sortWithinPartitions("shard")
    references = references.mapInArrow(
        _build_automata, "shard BIGINT, automaton BINARY"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in references}
    )
    match_broadcast = partial(
        _match_with_broadcast_automata, automata=automata, window=window
    )

    block_counts = shard_stats.filter(~is_hot_shard).select(
        "shard", ceil(col("streamed") / sharding.block_words).alias("blocks")
    )
    salt = pmod(xxhash64("doc", "offset"), "blocks")
    target_blocks = when(
        col("is_reference"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(salt))
    salted = (
        passages.filter(~is_hot_shard)
        .join(block_counts, "shard")
        .withColumn("block", explode(target_blocks))
    )
    salted = spread(salted, ["shard", "block"]).sortWithinPartitions(
        "shard", "block", desc("is_reference")
    )
    shuffled_spans = salted.mapInArrow(
        partial(_match_with_local_automata, window=window), _SPANS_SCHEMA
    )
    return (
        hot_passages.sortWithinPartitions("shard")
        .mapInArrow(match_broadcast, _SPANS_SCHEMA)
        .union(shuffled_spans)
    )


def _busiest_shards(shard_stats: DataFrame, window: int, budget: int) -> list[int]:
    """Greedily select the shards with the most streamed words whose references fit within ``budget`` words in total."""
    selected = []
    for row in (
        shard_stats.orderBy(desc("streamed"), "shard").limit(budget // window).collect()
    ):
        if row.held <= budget:
            selected.append(row.shard)
            budget -= row.held
    return selected


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs of windows that share a minimizer position, along with the minimizer hash."""
    for batch in split_batches(batches):
        word_hashes, sizes = hash_words(batch["text"])
        minima, positions = _sliding_minima(
            hash_grams(word_hashes, gram).view(np.int64), window - gram + 1
        )
        window_counts = np.maximum(sizes - window + 1, 0)
        window_indices = segment_indices(window_counts)
        starts = window_indices + np.repeat(np.cumsum(sizes) - sizes, window_counts)
        run_starts = np.flatnonzero(np.diff(positions[starts], prepend=-1))
        run_ends = np.flatnonzero(np.diff(positions[starts], append=-1))
        runs = [
            minima[starts[run_starts]],
            window_indices[run_starts].astype(np.int32),
            window_indices[run_ends].astype(np.int32),
        ]
        offsets = np.searchsorted(
            run_starts, np.append(0, np.cumsum(window_counts))
        ).astype(np.int32)
        anchors = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(runs, ["anchor", "first", "last"])
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "copies": batch["copies"].cast(pa.int64()),
                "anchors": anchors,
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of ``width`` values and the position of its first occurrence."""
    positions = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return values, positions


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[dict]]]:
    return groupby(
        (row for batch in split_batches(batches) for row in batch.to_pylist()),
        itemgetter("shard", "block"),
    )


def _build_automaton(reference_passages: Iterable[dict]) -> SuffixAutomaton:
    text_counts = Counter()
    for passage in reference_passages:
        text_counts[passage["text"]] += passage["copies"]
    return SuffixAutomaton.of(
        (text.encode().split(), count) for text, count in text_counts.items()
    )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (shard, _), passages in _group_by_block(batches):
        yield pa.record_batch(
            {
                "shard": [shard],
                "automaton": [pickle.dumps(tuple(_build_automaton(passages)))],
            }
        )


def _match_with_broadcast_automata(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    def generate_spans() -> Iterator[dict]:
        for (shard, _), passages in _group_by_block(batches):
            yield from _find_long_matches(
                SuffixAutomaton(*pickle.loads(automata.value[shard])), passages, window
            )

    return _span_batches(generate_spans())


def _match_with_local_automata(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Match each block against an automaton built from the reference passages at its start.

    The reference passages themselves are matched only in the shard's first block.
    """

    def generate_spans() -> Iterator[dict]:
        for (_, block), passages in _group_by_block(batches):
            groups = groupby(passages, itemgetter("is_reference"))
            reference_passages = list(next(groups)[1])
            automaton = _build_automaton(reference_passages)
            if block == 0:
                yield from _find_long_matches(automaton, reference_passages, window)
            for _, probe_passages in groups:
                yield from _find_long_matches(automaton, probe_passages, window)

    return _span_batches(generate_spans())


def _find_long_matches(
    automaton: SuffixAutomaton, passages: Iterable[dict], window: int
) -> Iterator[dict]:
    """Yield the maximal spans of each passage that are covered by matches of at least ``window`` words."""
    for (text, is_reference), duplicates in groupby(
        passages, itemgetter("text", "is_reference")
    ):
        spans = []
        for end, length in enumerate(
            automaton.matching_statistics(text.encode().split(), is_reference), start=1
        ):
            if length < window:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        for passage in duplicates:
            offset = passage["offset"]
            yield from (
                {"doc": passage["doc"], "start": offset + start, "end": offset + end}
                for start, end in spans
            )


def _span_batches(spans: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    key_type = pa.struct({"id": pa.int64(), "hash": pa.int64()})
    while rows := list(islice(spans, 10_000)):
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"doc": key_type, "start": pa.int32(), "end": pa.int32()})
        )
