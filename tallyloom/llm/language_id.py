"""Language identification using rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent character n-grams of length one to three, with each word lowercased and padded with a
space on both sides. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from tallyloom.llm.corpus import null_to_empty

UNDETERMINED = "und"

# Three code points of this many bits fit in one BIGINT, so an n-gram is packed into an integer without hashing.
_CODE_POINT_BITS = 21
_BLANK = ord(" ")
# The chunk size in characters, and the number of partial counts a task buffers before merging and flushing them.
_STEP = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of ``grams[i]`` for ``languages[j]``, or -1 if absent. ``grams`` is sorted."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance, and its score: 1 - distance / maximum distance."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[indices]
        in_profile = (ranks >= 0) & (self.grams[indices] == profile)[:, None]
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        best_index = int(distances.argmin())
        return self.languages[best_index], 1 - float(distances[best_index]) / (
            len(profile) * self.size
        )


def learn_profiles(
    training_data: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the ``size`` most frequent n-grams across its ``text`` values.

    Rows with no language or no letters are ignored, and duplicate rows are each counted. Frequency ties are ordered by
    length, then by code point. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
    """
    rows = training_data.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), null_to_empty("text")
    )
    partial_counts = rows.mapInArrow(
        _count_by_language, "lang STRING, gram BIGINT, count BIGINT"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= size)
        .limit(size * max_languages + 1)
        .toArrow()
    )
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def detect_language(
    spark: SparkSession, text: Column, profiles: LanguageProfiles
) -> Column:
    """Return a struct column with the predicted language, ``lang_pred``, and its ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` has no languages. Ties
    go to the first language in code point order.
    """
    broadcast_profiles = spark.sparkContext.broadcast(vars(profiles))

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageProfiles(**broadcast_profiles.value)
        counter = _GramCounter()
        for texts in batches:
            predictions = [
                model.nearest(*counter.count(value.as_py() or "")) for value in texts
            ]
            yield pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

    return identify(text.cast("string"))


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 1 / 3
) -> DataFrame:
    """Filter to rows scoring above ``min_score``, or to rows containing a letter if ``profiles`` has no languages.

    The default threshold keeps texts that mix known languages, and rejects other scripts and most random letters.
    """
    if not profiles.languages:
        return documents.filter(null_to_empty("text").rlike(r"\p{L}"))
    return documents.filter(
        detect_language(documents.sparkSession, col("text"), profiles)["score"]
        > min_score
    )


class _GramCounter:
    """Character n-gram counter that caches the normalised form of each code point."""

    def __init__(self):
        self._folded = np.zeros(2**_CODE_POINT_BITS, np.int32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams of ``text`` and their counts."""
        letters = self._letters(text)
        chunks = (
            letters[max(start - 2, 0) : start + _STEP]
            for start in range(0, len(letters), _STEP)
        )
        return _merge_counts(
            self._count_piece(chunk, overlap=2 * bool(index))
            for index, chunk in enumerate(chunks)
        )

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
        letters = self._folded.take(code_points)
        if not letters.all():
            for code_point in np.unique(code_points[letters == 0]):
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalpha()
                    else _BLANK
                )
            letters = self._folded.take(code_points)
        is_letter = letters != _BLANK
        return letters[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]

    @staticmethod
    def _count_piece(
        letters: np.ndarray, overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that end after the first ``overlap`` letters, which the previous chunk already covered."""
        unigrams = letters.astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        in_word_trigrams = trigrams[unigrams[1:-1] != _BLANK]
        unigrams = unigrams[overlap:]
        bigrams = bigrams[overlap // 2 :]
        return np.unique(
            np.concatenate([unigrams[unigrams != _BLANK], bigrams, in_word_trigrams]),
            return_counts=True,
        )


def _merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = zip(*parts)
    if len(ngrams) == 1:
        return ngrams[0], counts[0]
    table = pa.table({"gram": np.concatenate(ngrams), "count": np.concatenate(counts)})
    totals = (
        table.group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
        .sort_by("gram")
    )
    return totals["gram"].to_numpy(), totals["count_sum"].to_numpy()


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _GramCounter()
    buffer = defaultdict(list)
    buffer_size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, partial_counts = buffer.popitem()
            ngrams, counts = _merge_counts(partial_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    for batch in batches:
        for language, text in zip(batch[0].to_pylist(), batch[1]):
            ngrams, counts = counter.count(text.as_py())
            buffer[language].append((ngrams, counts))
            buffer_size += len(ngrams) + 1
            if buffer_size > _STEP:
                yield from flush()
                buffer_size = 0
    yield from flush()
