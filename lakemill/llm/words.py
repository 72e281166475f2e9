"""Word hashes of whole texts, as numpy arrays inside Arrow tasks.

A word is a run of characters other than space and the ASCII control characters tab to
carriage return.  Letters A to Z are lower-cased first; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = r"[\x20\x09-\x0D]+"

#: Texts are worked on in blocks of about this many bytes, so that a task's arrays stay small.
BLOCK_BYTES = 4 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text; one longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        edges = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *edges], [*edges, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, separators: str = SEPARATORS, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of every text in order, and the offset of each text's first word.

    Text ``i`` has the words ``offsets[i]:offsets[i + 1]``; a null text has none.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.split_pattern_regex(pc.ascii_lower(texts) if lower else texts, separators)
    flat = parts.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    edges = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return flat.filter(pa.array(real)).dictionary_encode(), before[edges]


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    distinct = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[words.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``width``-word shingles of every text, and each set's offset.

    A text with fewer words is one shingle as a whole; one without words has an empty set.
    """
    n = np.diff(offsets)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(width):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -k))
    sets = []
    for start, end, count in zip(offsets[:-1], offsets[1:], n):
        if count >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif count:
            whole = np.uint64(count)
            for h in hashes[start:end]:
                whole = mix(np.array([whole * np.uint64(31) + h], dtype=np.uint64))[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64), edges
