"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

Documents and benchmark items are reduced to fingerprints. Each fingerprint match is expanded to the full benchmark
window and verified word by word. Winnowing guarantees a common fingerprint in every shared window, and verification
eliminates false positives, so the result is exact.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    translate,
)

from tallyloom.llm.corpus import (
    hint_shuffle_hash,
    document_key,
    to_keyed_rows,
    null_to_empty,
    materialize,
)
from tallyloom.llm.spans import merge_runs
from tallyloom.llm.winnowing import explode_fingerprints, gram_hashes, start_positions

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD = r"[\p{Alnum}\P{ASCII}]+"

# Benchmark fingerprints are broadcast modulo this value, which bounds the broadcast size for any benchmark.
PREFILTER_SLOTS = 2**22


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find each occurrence of ``window`` consecutive words of a benchmark item, or of a whole shorter item.

    Returns, for every input row: ``doc_id``, ``n_words``, the matched word count ``n_hit``, the maximal ``spans`` of
    matched words (1-based first and last positions), the sorted matching ``item_ids``, and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Text is split on non-alphanumeric ASCII characters, and A-Z are
    lowercased. Items and documents without words never match. Duplicate items count once; an item with a null id still
    matches but is omitted from ``item_ids``. Duplicate documents each get the same result.
    """
    n_words = regexp_count(null_to_empty("text"), lit(_WORD)).cast("long")
    word_counts = documents.select(
        "doc_id", document_key().alias("doc"), n_words.alias("n_words")
    )
    joined = word_counts.join(
        _find_matches(documents, benchmark, window, gram), "doc", "left"
    )
    return joined.select(
        "doc_id",
        "n_words",
        coalesce(array_size("hit"), lit(0)).cast("long").alias("n_hit"),
        coalesce(_runs(col("hit")), array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated = materialize(
        _find_matches(documents, benchmark, window, gram).select("doc")
    )
    return (
        to_keyed_rows(documents)
        .join(hint_shuffle_hash(contaminated), "doc", "left_anti")
        .select("row.*")
    )


def _tokenize() -> Column:
    normalized = translate(
        null_to_empty("text"),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the sorted matched word positions (``hit``) and ``item_ids`` for each contaminated ``doc``."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    benchmark_windows = materialize(_benchmark_windows(benchmark, window, gram))
    # A fingerprint has only a few possible alignments in a window, regardless of how many items share it.
    alignments = benchmark_windows.select(
        "fingerprint", "offset", F.size("passage").alias("length")
    ).distinct()
    candidates = _candidate_fingerprints(documents, benchmark_windows, window).join(
        materialize(alignments), "fingerprint"
    )
    aligned = candidates.withColumn("start", col("position") - col("offset")).filter(
        "start >= around_start"
    )
    passage = F.slice(
        "around",
        greatest(col("start") - col("around_start") + 1, lit(1)),
        col("length"),
    )
    matches = aligned.select("doc", "start", passage.alias("passage")).join(
        benchmark_windows, "passage"
    )
    matched_positions = sequence("start", col("start") + F.size("passage") - 1)
    return matches.groupBy("doc").agg(
        sort_array(array_distinct(flatten(collect_set(matched_positions)))).alias(
            "hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each distinct benchmark ``passage`` with its ``item_id``, ``fingerprint`` and fingerprint ``offset``.

    For very short items, the k-gram size ``gram`` is halved until it fits.
    """
    words = col("words")
    length = least(F.size("words"), lit(window))
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size(words) > 0
    )
    windows = items.withColumn("start", explode(start_positions(words, length)))
    passages = windows.select(
        "item_id", F.slice(words, col("start"), length).alias("passage")
    ).distinct()
    gram_sizes = lit([gram >> shift for shift in range(gram.bit_length())])
    return (
        passages.withColumn(
            "gram",
            array_max(F.filter(gram_sizes, lambda size: size <= F.size("passage"))),
        )
        .withColumn("grams", gram_hashes(col("passage"), col("gram")))
        .withColumn("fingerprint", array_min("grams"))
        .withColumn(
            "offset", (array_position("grams", col("fingerprint")) - 1).cast("int")
        )
        .drop("grams")
    )


def _candidate_fingerprints(
    documents: DataFrame, benchmark_windows: DataFrame, window: int
) -> DataFrame:
    """Return document fingerprints that may match the benchmark, with their ``position`` and context (``around``).

    Documents are winnowed once per k-gram size, using that size's shortest passage length as the guarantee threshold.
    """
    min_lengths = benchmark_windows.groupBy("gram").agg(
        F.min(F.size("passage"))
    ).collect() or [(1, window)]
    guarantee_by_gram = create_map(
        *(lit(value) for pair in min_lengths for value in pair)
    )
    tokenized = documents.select(
        document_key().alias("doc"), _tokenize().alias("words")
    )
    tokenized = tokenized.select(
        "*", explode(guarantee_by_gram).alias("gram", "guarantee")
    )
    fingerprints = explode_fingerprints(
        tokenized, "words", col("gram"), col("guarantee")
    )
    slot = pmod("fingerprint", lit(PREFILTER_SLOTS))
    prefilter = broadcast(benchmark_windows.select(slot.alias("slot")).distinct())
    context_start = greatest(col("position") - window + 1, lit(1))
    return fingerprints.join(prefilter, slot == col("slot"), "left_semi").select(
        "doc",
        "fingerprint",
        "position",
        context_start.alias("around_start"),
        F.slice("words", context_start, col("position") + window - context_start).alias(
            "around"
        ),
    )


def _runs(positions: Column) -> Column:
    """Return the first and last value of each run of consecutive values in a sorted array."""
    return merge_runs(
        positions,
        lambda previous, current: current == previous + 1,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
