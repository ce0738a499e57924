"""Deduplication of repeated runs of lines by winnowing over line hashes. Uses only built-in Spark functions.

Fingerprints that occur at multiple positions are expanded in both directions to every window of lines that can contain
them. Each window is compared only with its first occurrence rather than pairwise, so even a run shared by a third of
the corpus costs one row per occurrence. Together, the overlapping windows cover the full repeated run.

A line is often an entire paragraph or notice, so each line also acts as its own fingerprint. Short lines can repeat by
chance, so the shorter a line is, the more documents must contain it before it counts as a duplicate on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import (
    WHITE_SPACE,
    hint_shuffle_hash,
    document_key,
    to_keyed_rows,
    null_to_empty,
    materialize,
    materialize_with_cleanup,
    word_count,
)
from tallyloom.llm.winnowing import explode_fingerprints
from tallyloom.operators.partitioning import prepare_for_skew_join

_LONG_LINE_CHARS = 40
_MIN_SHARED_WORDS = 20


def remove_repeated_runs(
    documents: DataFrame, min_lines: int | None = None, gram: int = 1
) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence by document ID, then by position.

    By default, repeated runs of two or more lines are always removed. A single repeated line is removed if it has at
    least 40 characters, if its word count times its document frequency is at least 20, or if it is the only line of
    both its document and an earlier one. If ``min_lines`` is set, only run length matters: runs of at least that many
    lines are removed and shorter ones are kept.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``, ``removed_lines`` (1-based) and
    the original row as the struct ``row``.

    Lines are split on line feeds and trimmed before comparison. Blank lines neither count towards a run nor break it,
    and are removed only from inside one. Runs are detected on the original input. A null text stays null and, like an
    empty text, has no lines. Rows with the same ID and text share a position, so they get the same result.
    """
    window_size = 2 if min_lines is None else min_lines
    if not 1 <= gram <= window_size:
        raise ValueError(
            "gram must lie between 1 and min_lines, or 2 if that is not given"
        )

    def find_lines_to_remove() -> DataFrame:
        lines = _hash_lines(documents)
        spans = _find_duplicate_windows(
            _candidate_windows(
                _line_fingerprints(lines, window_size, gram), window_size
            )
        )
        return _collect_removed_lines(
            spans.unionByName(_find_duplicate_lines(lines))
            if min_lines is None
            else spans
        )

    removed_lines = materialize_with_cleanup(
        documents.sparkSession, find_lines_to_remove
    )
    rows = to_keyed_rows(documents).join(
        hint_shuffle_hash(removed_lines), "doc", "left"
    )
    rows = rows.withColumn("lines", split(null_to_empty("row.text"), "\n"))
    kept_line_numbers = array_except(sequence(lit(1), size("lines")), "removed")
    deduplicated_text = array_join(
        transform(kept_line_numbers, lambda number: element_at("lines", number)), "\n"
    )
    return rows.select(
        "row.doc_id",
        when(col("removed").isNull(), col("row.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        when(null_to_empty("row.text") == "", 0)
        .otherwise(size("lines"))
        .cast("long")
        .alias("n_lines"),
        coalesce("removed", array()).alias("removed_lines"),
        "row",
    )


def strip_repeated_runs(
    documents: DataFrame, min_lines: int | None = None, gram: int = 1
) -> DataFrame:
    """Apply ``remove_repeated_runs``, preserving all input columns and updating ``n_chars`` if present.

    Documents that become blank are dropped; those that were already blank are kept.
    """
    rows = remove_repeated_runs(documents, min_lines, gram)
    is_unchanged = size("removed_lines") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    retained_rows = rows.filter(is_unchanged | (btrim("text", lit(WHITE_SPACE)) != ""))
    return retained_rows.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return the non-blank ``lines`` of each ``doc``: number, hash and document count ``needed`` for single-line removal."""

    def to_line_struct(line: Column, index: Column) -> Column:
        min_docs = when(length(line) >= _LONG_LINE_CHARS, 1).otherwise(
            ceil(_MIN_SHARED_WORDS / word_count(line))
        )
        fields = (
            (index + 1).alias("number"),
            xxhash64(line).alias("hash"),
            min_docs.alias("needed"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(
        split(null_to_empty("text"), "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = array_compact(transform(trimmed, to_line_struct))
    return materialize(
        documents.select(document_key().alias("doc"), lines.alias("lines"))
    )


def _line_fingerprints(rows: DataFrame, min_lines: int, gram: int) -> DataFrame:
    """Return one row per ``fingerprint`` in each ``doc``, with the surrounding lines in ``around``."""
    # Spark would inline a plain ``lines.hash`` into the loop over n-grams and rebuild the array for every line.
    hashes = transform("lines", lambda line: line["hash"])
    fingerprints = explode_fingerprints(
        rows.withColumn("hashes", hashes), "hashes", gram, min_lines
    )
    start = greatest(col("position") - (min_lines - gram), lit(1))
    context_lines = F.slice("lines", start, col("position") + min_lines - start)
    return materialize(
        fingerprints.select("doc", "fingerprint", context_lines.alias("around"))
    )


def _candidate_windows(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Return the line ``hashes`` and span (``place``) of each window that contains a repeated fingerprint."""
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = fingerprints.join(
        prepare_for_skew_join(repeated), "fingerprint", "left_semi"
    )
    sliding_windows = transform(
        sequence(lit(1), size("around") - min_lines + 1),
        lambda start: F.slice("around", start, min_lines),
    )
    lines = col("lines")
    span = struct(
        "doc",
        lines[0]["number"].alias("first"),
        lines[min_lines - 1]["number"].alias("last"),
    )
    windows = matches.select("doc", explode(sliding_windows).alias("lines"))
    return materialize(
        windows.select(col("lines.hash").alias("hashes"), span.alias("place"))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the span (``place``) of each window that duplicates an earlier one."""
    earliest = windows.groupBy("hashes").agg(
        F.min("place").alias("earliest"), count("*").alias("count")
    )
    return (
        windows.join(prepare_for_skew_join(earliest.filter("count > 1")), "hashes")
        .filter("place > earliest")
        .select("place")
    )


def _find_duplicate_lines(rows: DataFrame) -> DataFrame:
    """Return the span (``place``) of each line that duplicates an earlier one, excluding likely chance matches."""
    span = struct("doc", col("number").alias("first"), col("number").alias("last"))
    lines = rows.select("doc", (size("lines") == 1).alias("is_whole"), inline("lines"))
    lines = lines.select("hash", "needed", "is_whole", span.alias("place"))
    line_stats = lines.groupBy("hash", "needed").agg(
        F.min("place").alias("earliest"),
        F.min(when(col("is_whole"), col("place"))).alias("earliest_whole"),
        count_distinct("place.doc").alias("documents"),
        count("*").alias("count"),
    )
    repeated_lines = lines.join(
        prepare_for_skew_join(line_stats.filter("count > 1")), ["hash", "needed"]
    )
    is_duplicate = "(documents >= needed AND place > earliest) OR (is_whole AND place > earliest_whole)"
    return repeated_lines.filter(is_duplicate).select("place")


def _collect_removed_lines(spans: DataFrame) -> DataFrame:
    """Collect the line numbers covered by ``spans`` into a sorted ``removed`` array for each ``doc``."""
    lines = spans.select(
        "place.doc", explode(sequence("place.first", "place.last")).alias("line")
    )
    return lines.groupBy("doc").agg(sort_array(collect_set("line")).alias("removed"))
