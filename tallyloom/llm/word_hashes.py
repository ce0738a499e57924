"""64-bit hashes of words and word n-grams, computed on the buffers of an Arrow batch."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects all output bits."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each segment length ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        chunk_starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(
    texts: pa.Array, fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in ``texts`` in order, and the word count of each text.

    Words are split on ASCII whitespace. ``fold_case`` lowercases A-Z first. ``texts`` must not contain nulls.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = np.append(np.insert(data, offsets, ord(" ")), np.full(8, ord(" "), np.uint8))
    if fold_case:
        data |= (data - ord("A") < 26).view(np.uint8) << 5
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return _hash_byte_ranges(data, starts, lengths), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_grams(word_hashes: np.ndarray, gram: int) -> np.ndarray:
    """Hash the n-gram of ``gram`` words starting at each position, zero-padding past the end."""
    padded = np.append(word_hashes, np.zeros(gram, np.uint64))
    hashes = word_hashes.copy()
    for offset in range(1, gram):
        hashes *= _GOLDEN
        hashes += padded[offset : offset + len(word_hashes)]
    return mix64(hashes)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of ``data`` in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[start] << excess_bits) + remaining.view(np.uint64) * _GOLDEN
        )

    hashes = hash_block(starts, lengths)
    multi_block_ids = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[multi_block_ids] - 1) // 8
    range_ids = np.repeat(multi_block_ids, extra_blocks)
    block_offsets = 8 * segment_indices(extra_blocks) + 8
    np.add.at(
        hashes,
        range_ids,
        hash_block(
            starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
        ),
    )
    hashes[multi_block_ids] = mix64(hashes[multi_block_ids])
    return hashes
