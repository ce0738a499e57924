"""Build the shingle set of each text, sorted by document frequency.

Most shingles occur only once, so one row per shingle would be wasteful. Texts are grouped into chunks instead. Each
chunk pre-aggregates its shingle counts and sends one packed request row to each hash bucket, which returns global
totals for repeated shingles only. A shingle found in a third of all texts is thus shuffled to its bucket once per
chunk, not once per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.corpus import materialize
from tallyloom.llm.word_hashes import hash_grams, hash_words, split_batches
from tallyloom.operators.partitioning import spread, get_shuffle_partitions

# Target bytes of input text per chunk and per shingle-counting bucket.
CHUNK_BYTES = 2**21
BUCKET_BYTES = 2**22

PARITY_WORDS = 16

_INT64_LIST = pa.list_(pa.int64())
_SETS_SCHEMA = pa.schema(
    {
        "vertex": pa.int64(),
        "size": pa.int64(),
        "tokens": _INT64_LIST,
        "frequencies": _INT64_LIST,
        "parities": _INT64_LIST,
    }
)


def build_shingle_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Return the shingle set ``size``, repeated ``tokens`` and their ``frequencies`` for each ``vertex`` of ``texts``.

    ``texts`` has ``text``, ``n_bytes`` and a ``vertex`` that is sequential within each file. Tokens are 64-bit shingle
    hashes, sorted by ascending frequency. They are null if they make up less than ``percent`` of the set, which then
    cannot meet the similarity threshold. Frequencies are counted on truncated hashes and may be overestimates, but a
    token has the same frequency in every set.

    Each token flips one bit of ``parities``, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference.
    """
    n_texts, n_bytes = texts.agg(count("*"), coalesce(F.sum("n_bytes"), lit(0))).first()
    counter = _ShingleCounter(
        words,
        percent,
        max(get_shuffle_partitions(texts.sparkSession), n_bytes // BUCKET_BYTES),
    )
    texts_per_chunk = max(n_texts * CHUNK_BYTES // (n_bytes + 1), 1)
    chunks = texts.select(
        expr(f"vertex DIV {texts_per_chunk}").alias("chunk"), "vertex", "text"
    )
    partial_counts = chunks.mapInArrow(
        counter.ask, "bucket BIGINT, chunk BIGINT, tags BINARY, counts BINARY"
    )
    global_counts = spread(partial_counts, ["bucket"]).groupBy("bucket")
    global_counts = materialize(
        global_counts.applyInArrow(
            _aggregate_bucket_counts,
            "bucket BIGINT, chunk BIGINT, tags BINARY, counts BINARY",
        )
    )
    cogrouped = (
        spread(chunks, ["chunk"])
        .groupBy("chunk")
        .cogroup(spread(global_counts, ["chunk"]).groupBy("chunk"))
    )
    return materialize(
        cogrouped.applyInArrow(
            lambda chunk, counts: counter.order(chunk, counts),
            from_arrow_schema(_SETS_SCHEMA),
        )
    )


@dataclass(frozen=True)
class _ShingleCounter:
    words: int
    percent: int
    buckets: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the 32-bit token ``tags`` and their chunk-level document frequencies for each chunk and bucket."""
        for batch in split_batches(batches, 4 * CHUNK_BYTES):
            chunk_ids = batch["chunk"].to_numpy()
            for chunk_id in np.unique(chunk_ids):
                tokens = np.concatenate(
                    self._sets([batch.filter(chunk_ids == chunk_id)])
                )
                slots, counts = np.unique(self._slots(tokens), return_counts=True)
                starts = np.flatnonzero(np.diff(slots >> 32, prepend=-1))
                yield _pack_counts(
                    slots[starts] >> 32,
                    np.full(len(starts), chunk_id),
                    starts,
                    slots,
                    counts,
                )

    def order(self, chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Build one chunk's frequency-sorted shingle sets from the global counts of its tokens."""
        global_counts = global_counts.sort_by("bucket")
        tags, totals, lengths = _unpack_counts(global_counts)
        repeated_slots, first_indices = np.unique(
            np.repeat(global_counts["bucket"].to_numpy(), lengths) << 32 | tags,
            return_index=True,
        )
        repeated_slots = np.append(repeated_slots, np.iinfo(np.int64).max)
        totals = np.append(totals[first_indices], 0)
        rows = []
        for vertex, tokens in zip(
            chunk["vertex"].to_pylist(), self._sets(chunk.to_batches())
        ):
            rows.append({"vertex": vertex, "size": len(tokens)})
            slots = self._slots(tokens)
            positions = np.searchsorted(repeated_slots, slots)
            is_repeated = repeated_slots[positions] == slots
            if 100 * np.count_nonzero(is_repeated) >= self.percent * len(tokens) > 0:
                rows[-1] |= _build_set_fields(
                    tokens[is_repeated].view(np.int64), totals[positions[is_repeated]]
                )
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    def _sets(self, batches: list[pa.RecordBatch]) -> list[np.ndarray]:
        """Return the sorted distinct tokens of each text. Short texts are zero-padded to form a single shingle."""
        shingle_sets = []
        for batch in split_batches(batches):
            hashes, sizes = hash_words(batch["text"], fold_case=True)
            ends = np.cumsum(sizes)
            gram_hashes = hash_grams(
                np.insert(hashes, np.repeat(ends, self.words), 0), self.words
            )
            for start, size in zip(
                ends - sizes + self.words * np.arange(len(sizes)), sizes.tolist()
            ):
                tokens = np.sort(
                    gram_hashes[
                        start : start + max(size - self.words + 1, min(size, 1))
                    ]
                )
                shingle_sets.append(
                    np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
                )
        return shingle_sets

    def _slots(self, tokens: np.ndarray) -> np.ndarray:
        """Pack each token's bucket into the upper 32 bits and its tag into the lower 32 bits."""
        return ((tokens >> 32) * self.buckets >> 32 << 32 | tokens & 0xFFFFFFFF).view(
            np.int64
        )


def _build_set_fields(
    tokens: np.ndarray, frequencies: np.ndarray
) -> dict[str, np.ndarray]:
    sort_order = np.argsort(frequencies, kind="stable")
    n_bits = 64 * PARITY_WORDS
    parities = np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )
    return {
        "tokens": tokens[sort_order],
        "frequencies": frequencies[sort_order],
        "parities": parities,
    }


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the totals of each chunk's repeated tags."""
    tags, counts, lengths = _unpack_counts(questions)
    tag_indices = pa.array(tags).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(tag_indices, counts), np.iinfo(np.uint32).max)[
        tag_indices
    ]
    repeated = np.flatnonzero(totals > 1)
    starts = np.searchsorted(repeated, np.cumsum(lengths) - lengths)
    buckets = questions["bucket"].to_numpy()
    chunk_ids = questions["chunk"].to_numpy()
    return pa.Table.from_batches(
        [_pack_counts(buckets, chunk_ids, starts, tags[repeated], totals[repeated])]
    )


def _pack_counts(
    buckets: np.ndarray,
    chunk_ids: np.ndarray,
    starts: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    offsets = pa.py_buffer(4 * np.append(starts, len(tags)).astype(np.int32))

    def to_binary(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, offsets, pa.py_buffer(values.astype("<u4"))],
        )

    return pa.record_batch(
        {
            "bucket": buckets,
            "chunk": chunk_ids,
            "tags": to_binary(tags),
            "counts": to_binary(counts),
        }
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into flat arrays of tags and counts, plus the number of entries in each row."""
    tags = rows["tags"].to_pylist()
    counts = rows["counts"].to_pylist()
    lengths = np.array([len(packed) // 4 for packed in tags], np.int64)
    return (
        np.frombuffer(b"".join(tags), "<u4"),
        np.frombuffer(b"".join(counts), "<u4"),
        lengths,
    )
