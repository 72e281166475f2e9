"""Pack tokenised documents into training sequences of one length, with no padding to speak of.

Each document is placed as it comes.  Its whole windows are sequences of their own; what is
left over joins a partly filled window.  The window is chosen by its fill level, so that the
sum of squares of the numbers of windows at every level grows least.  This keeps all levels in
stock, and a left-over of any size soon finds a window that it fills up.

Every task packs its own rows and holds only its open windows.  At its end these are filled up
with pieces cut from one another.  The last one is cut into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.words import blocks, split_words

#: Most windows that a task keeps open; beyond, they are filled up and closed early.
OPEN_WINDOWS = 20_000

#: Most words whose ids a worker remembers; beyond, it starts anew.
KNOWN_WORDS = 1_000_000

#: Pieces in an output batch.
BATCH_PIECES = 2_000

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64())])
_PIECES_DDL = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

#: A piece in a window: document, its tokens before the piece, ids, and its tokens in all.
Piece = tuple[int | None, int, np.ndarray, int]


class Levels:
    """The partly filled windows by fill level, and the choice of the next one."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, dtype=np.int64)  # a full window counts at no level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(length)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece, shorter than a window, where squares grow least; the window if it is full."""
        size = len(piece[2])
        before, after = self.counts[: self.length - size + 1], self.counts[size:]
        growth = 2 * (after - before) + 2
        growth[-1] -= 2 * after[-1] + 1  # a full window leaves the levels
        growth[before == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * after[0] + 1  # a new window
        level = int(np.argmin(growth))
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + size == self.length:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Empty all levels into full windows, and at most one window for each power of two."""
        pieces = [piece for level in reversed(self.windows) for window in level for piece in window]
        self.__init__(self.length)
        left = sum(len(ids) for _, _, ids, _ in pieces)
        window, room = [], 0
        for doc, start, ids, total in pieces:
            while len(ids):
                room = room or (self.length if left >= self.length else 1 << (left.bit_length() - 1))
                part, ids = ids[:room], ids[room:]
                window.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield window
                    window = []


class Encoder:
    """Token ids of whole texts.  With ``by_word``, each different word is encoded once."""

    def __init__(self, tokenizer: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.encode, self.by_word = Tokenizer.from_str(tokenizer).encode_batch_fast, by_word
        self.ignores_case = "Lowercase" in json.dumps(json.loads(tokenizer)["normalizer"])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.edges = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if not self.by_word:
            for found in self.encode([text or "" for text in texts.to_pylist()], add_special_tokens=False):
                yield np.array(found.ids, dtype="<u4")
            return
        words, offsets = split_words(texts, lower=self.ignores_case)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        distinct = words.dictionary.to_pylist()
        new = list(filterfalse(self.known.__contains__, distinct))
        found = [encoding.ids for encoding in self.encode(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ends = self.edges[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype="<u4")])
        self.edges = np.concatenate([self.edges, ends])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        start, size = self.edges[place], self.edges[place + 1] - self.edges[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        for low, high in zip(ends[offsets[:-1]], ends[offsets[1:]]):
            yield ids[low:high]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, by_word: bool) -> Encoder:
    """One encoder for all tasks that a Python worker runs, with the words it has met."""
    return Encoder(tokenizer, by_word)


def _packer(tokenizer: str, length: int, end_id: int, by_word: bool):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder, levels = shared_encoder(tokenizer, by_word), Levels(length)
        for block in blocks(batches):
            for doc, found in zip(block.column("doc_id").to_pylist(), encoder.texts(block.column("text"))):
                ids = np.append(found, np.array([end_id], dtype="<u4"))
                whole = len(ids) // length * length
                for start in range(0, whole, length):
                    yield [(doc, start, ids[start : start + length], len(ids))]
                if whole < len(ids):
                    full = levels.place((doc, whole, ids[whole:].copy(), len(ids)))
                    if full:
                        yield full
                    elif levels.counts.sum() > OPEN_WINDOWS:
                        yield from levels.close()
        yield from levels.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rows = TaskContext.get().partitionId() << 33, []
        for window in windows(batches):
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= BATCH_PIECES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return pack


def pack_documents(
    documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, by_word: bool = False
) -> DataFrame:
    """Deal the token ids of all documents into sequences of ``length``, one row per piece.

    ``tokenizer`` is the path of a tokenizer's JSON file, read here and sent to the tasks.
    With ``by_word``, which is several times faster, words are encoded apart; this is right only
    for tokenizers that drop white space and join nothing across it.
    ``end_id`` closes every document; a null or empty text is that id alone.  A piece has its
    document's ``doc_id``, the ``start`` of the piece in the document, its ``ids`` (unsigned
    32-bit, little-endian), the document's ``doc_tokens``, and its place: ``sequence_id`` and
    ``offset``.  Every id is in exactly one piece.  Sequences have ``length`` tokens, or a
    smaller power of two at the end of a task.

    Every row is a document, repeated and null ids included; other columns are ignored.  The
    packing follows the order of the rows within each task: a stored table always gives the same
    sequences, while the result over a shuffled table should be written before it is used.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    text = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return text.mapInArrow(_packer(Path(tokenizer).read_text(encoding="utf-8"), length, end_id, by_word), _PIECES_DDL)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The ``ids`` of each whole sequence, with the ``lengths`` of its pieces in order, so that
    a model can be kept from looking across documents."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    lengths = F.transform("parts", lambda p: (F.octet_length(p["ids"]) / 4).cast("int"))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), lengths.alias("lengths"))
