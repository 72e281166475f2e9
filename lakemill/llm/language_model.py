"""Scoring texts by a context-mixing language model.

A text is a sequence of words and one end.  Every word, known or new, is coded bit by bit: each
bit is predicted from the last byte, the last two bytes, the whole word so far, and the word so
far together with the last two bytes of the word before.  The predictions are mixed in the
logistic domain.  A gate, how often the last two contexts have been seen, selects the mixing
weights; a last table refines the mixed probability by how such predictions have turned out.

The contexts of bytes learn from every distinct training word once, so they say how new words are
spelt.  The contexts of words so far learn from every word of the training texts.  Their counts
grow with the texts and stay on the executors: words are sorted into blocks, and only what
neighbouring blocks share is summed between them.  The counts of byte pairs are bounded by the
alphabet.  The weights are fitted to a histogram of the predictions for all training words.

While a text is read, its own words so far become likelier, too.  Frequent words are looked up
inside the tasks that read the texts; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import saved
from lakemill.llm.words import blocks, hash_words, mix, split_words

#: How often the word so far has been seen: the least counts of the classes, alone and after the word before.
SEEN, SEEN_AFTER = (1, 2, 4, 16, 256), (1, 2, 4, 16)
GATES = (len(SEEN) + 1) * (len(SEEN_AFTER) + 1)
#: Steps that a prediction's log odds are counted in, the largest log odds that these tell apart,
#: and the steps of the refinement.
LEVELS, REACH, STEPS = 15, 8.0, 33
#: A byte, or the start of the word.
BYTES = 257
#: Rows from which a block of sorted words ends, and bits that a task works on at once.
BLOCK_ROWS, BLOCK_BITS = 30_000, 1 << 18
#: The most frequent words after their last word's ending, which every task holds.
HEAD_WORDS = 200_000
#: The share of each word's probability that comes from the text's own words so far.
OWN_WORDS = 0.15


def _salt(after: np.ndarray) -> np.ndarray:
    """What turns the hash of a word, or its beginning, into that of the same after another word's ending."""
    return mix(after.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))


class _Counts:
    """Zeros and ones after each beginning.  ``group`` is the beginning that each bit follows.

    At every depth, sorted words that are equal so far are neighbours.
    """

    def __init__(self, keys: np.ndarray, depth: np.ndarray, bit: np.ndarray, weight: np.ndarray):
        order = np.argsort(depth, kind="stable")
        sorted_keys, depth = keys[order], depth[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (sorted_keys[1:] != sorted_keys[:-1]) | (depth[1:] != depth[:-1])
        self.group = np.empty(len(order), dtype=np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.keys = keys[self.first].view(np.int64)
        self.seen = np.bincount(self.group * 2 + bit, weight, 2 * len(self.first)).reshape(-1, 2)

    def add_shared(self, edged: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> None:
        """Take the counts over all blocks where other blocks have words with the same beginning."""
        key, seen = shared
        if len(key):
            some = np.flatnonzero(edged[self.first])
            at = np.minimum(np.searchsorted(key, self.keys[some]), len(key) - 1)
            hit = key[at] == self.keys[some]
            self.seen[some[hit]] = seen[at[hit]]


class _Block:
    """Sorted words with all bits of them and their closing spaces, and what is known before each bit.

    ``owner`` is the number of a bit's word, ``pair`` stands for the two bytes before the
    present one, ``node`` for the bits of the present one so far, and ``so_far`` for the word up to
    here.  ``edged`` bits follow what the first or last word begins with, too.  ``word``, ``after`` and
    ``n`` tell how often each word came after each ending of the word before.
    """

    def __init__(self, row: dict[str, pa.Scalar]):
        self.number, self.words = row["block"].as_py(), row["words"].values.to_pylist()
        self.after, self.n, items = (row[c].values.to_numpy(zero_copy_only=False) for c in ("after", "n", "items"))
        self.word = np.repeat(np.arange(len(self.words)), items)
        self.total = np.bincount(self.word, self.n, len(self.words))
        coded = [w.encode() + b" " for w in self.words]
        data = np.frombuffer(b"".join(coded), dtype=np.uint8).astype(np.uint64)
        self.sizes = sizes = np.array([len(w) for w in coded])
        self.start = np.cumsum(sizes) - sizes
        start = np.repeat(self.start, sizes)
        place = np.arange(len(data)) - start
        one, two = (np.where(place >= k, np.roll(data, k).astype(np.int64) + 1, 0) for k in (1, 2))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(data + place.astype(np.uint64) * np.uint64(BYTES) + np.uint64(1)), dtype=np.uint64)])
        shift = np.arange(8, dtype=np.uint64)
        node = (data[:, None] >> (np.uint64(8) - shift)) | (np.uint64(1) << shift)
        self.bit = ((data[:, None] >> (np.uint64(7) - shift)) & np.uint64(1)).ravel().astype(np.int8)
        self.so_far = mix((sums[:-1] - sums[start])[:, None] * np.uint64(0x9E3779B97F4A7C15) + node).ravel()
        self.node = node.ravel().astype(np.uint8)
        self.owner, self.pair = (np.repeat(x.astype(np.int32), 8) for x in (np.repeat(np.arange(len(coded)), sizes), one * BYTES + two))
        deepest = np.uint16 if sizes.max() * 8 < 2**16 else np.int64  # short integers sort much faster
        self.depth = (place[:, None] * 8 + np.arange(8)).ravel().astype(deepest)
        self.edged = np.zeros(len(self.bit), dtype=bool)
        for end in (0, -1):
            begins = np.zeros(int(sizes.max()) * 8, dtype=np.uint64)
            begins[: sizes[end] * 8] = self.so_far[self.start[end] * 8 :][: sizes[end] * 8]
            self.edged |= begins[self.depth] == self.so_far
        self.edge_bits = np.bincount(self.owner, self.edged, len(coded)).astype(np.int64)
        shared = row["shared"].values if "shared" in row else None  # null where no other block has such words
        key, *seen = [shared.field(k).to_numpy(zero_copy_only=False) for k in range(3)] if shared is not None else np.zeros((3, 0))
        order = np.argsort(key)
        self.shared = key[order], np.stack(seen, 1)[order]

    def beginnings(self) -> _Counts:
        """What follows each word so far."""
        counts = _Counts(self.so_far, self.depth, self.bit, self.total[self.owner])
        counts.add_shared(self.edged, self.shared)
        return counts

    def _common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many bits of two words follow the same beginning."""
        low, high = np.zeros(len(one), dtype=np.int64), np.minimum(self.sizes[one], self.sizes[other]) * 8 - 1
        while np.any(low < high):
            middle = (low + high + 1) // 2
            same = self.so_far[self.start[one] * 8 + middle] == self.so_far[self.start[other] * 8 + middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low + 1

    def beginnings_after(self, edged_only: bool = False) -> Iterator[_After]:
        """What follows each word so far after each ending, for some rows at a time."""
        order = np.argsort(self.after, kind="stable")
        after, word = self.after[order], self.word[order]
        heads = np.flatnonzero(np.diff(after, prepend=-1))  # an ending's rows stay together
        sizes, met = self.sizes[word] * 8, self.edge_bits[word]
        if not edged_only:  # beyond what the neighbours begin with, too, a row is alone
            common = np.concatenate([self._common(word[:-1], word[1:]) * (after[:-1] == after[1:]), [0]])
            met = np.maximum(met, np.maximum(common, np.roll(common, 1)))
        part = (np.cumsum(sizes) - sizes)[heads] // BLOCK_BITS
        cuts = heads[np.flatnonzero(np.diff(part, prepend=-1))]
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            yield _After(self, order[a:b], met[a:b])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class _After:
    """Some rows of a block, and what followed their words so far after the same endings.

    The first ``met`` bits of a row may follow what other rows begin with, too: these are counted.  All
    later ones have only been seen in the row itself.
    """

    def __init__(self, block: _Block, rows: np.ndarray, met: np.ndarray):
        word = block.word[rows]
        self.block, self.rows, self.n, self.sizes, self.met = block, rows, block.n[rows], block.sizes[word] * 8, met
        self.start = block.start[word] * 8
        self.some = _ranges(self.start, met)
        keys = block.so_far[self.some] ^ np.repeat(_salt(block.after[rows]), met)
        self.counts = _Counts(keys, block.depth[self.some], block.bit[self.some], np.repeat(self.n, met))
        self.counts.add_shared(block.edged[self.some], block.shared)

    def bits(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of all bits in the block, and those of the counted ones among them."""
        return _ranges(self.start, self.sizes), _ranges(np.cumsum(self.sizes) - self.sizes, self.met)

    def each(self, counted: np.ndarray, alone: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A value for every bit, from those of the counted bits (at the places ``at``) and of the rows."""
        values = np.repeat(alone, self.sizes)
        values[at] = counted
        return values


def _sort_words(block_rows: int):
    """Neighbouring words as one row: a block.  All rows of a word are in the same block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal number
            word, after, n = (table[c].combine_chunks() for c in ("word", "after", "n"))
            heads = np.concatenate([[0], np.flatnonzero(pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)) + 1])
            totals = np.add.reduceat(n.to_numpy(), heads)
            lists = [word.take(pa.array(heads)), pa.array(np.diff([*heads, len(word)])), after, n]
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *[pa.ListArray.from_arrays([0, len(x)], x) for x in lists], pa.array([int(totals.sum())]), pa.array([int((totals > 0).sum())])],
                ["block", "words", "items", "after", "n", "tokens", "distinct"])

        for batch in (b.slice(k, block_rows) for b in batches for k in range(0, len(b), block_rows)):
            held.append(batch)
            if sum(map(len, held)) >= block_rows:
                table = pa.Table.from_batches(held)
                same = pc.equal(table["word"], table["word"][-1]).to_numpy()
                whole = len(same) - int(same.sum())
                held = table.slice(whole).to_batches()
                if whole:
                    yield block(table.slice(0, whole))
        if sum(map(len, held)):
            yield block(pa.Table.from_batches(held))

    return run


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(len(batch)):
            yield _Block({c: batch.column(c)[i] for c in batch.schema.names})


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits after each byte pair, and those after what a block's first and last words begin with."""
    names = ["block", "key", "zeros", "ones"]
    for block in _each_block(batches):
        at, pairs = pd.factorize(block.pair)
        learnt = (block.total > 0)[block.owner].astype(float)
        seen = np.bincount((at * 256 + block.node) * 2 + block.bit, learnt, len(pairs) * 512).reshape(-1, 2)
        some = np.flatnonzero(seen.sum(1))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(some), pa.int64()), pa.array(pairs[some // 256] * 256 + some % 256), *map(pa.array, seen[some].T)], names)
        alone = block.beginnings()
        edge = block.edged[alone.first]
        for keys, seen in [(alone.keys[edge], alone.seen[edge]), *((a.counts.keys, a.counts.seen) for a in block.beginnings_after(edged_only=True))]:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block.number)), pa.array(keys), *map(pa.array, seen.T)], names)


def _odds(seen: np.ndarray) -> np.ndarray:
    """The log odds of a one after so many zeros and ones."""
    return np.log((seen[..., 1] + 0.02) / (seen[..., 0] + 0.02)).astype(np.float32)


def _levels(seen: np.ndarray) -> np.ndarray:
    """The log odds of each bit (last axis) without its present occurrence in the counts, as whole steps."""
    odds = np.stack([_odds(np.maximum(seen - own, 0)) * sign for own, sign in (((1, 0), -1), ((0, 1), 1))], -1)
    return ((np.clip(odds, -REACH, REACH) + REACH) / (2 * REACH) * (LEVELS - 1)).round().astype(np.int32)


def _gates(seen: np.ndarray, classes: tuple[int, ...]) -> np.ndarray:
    return np.searchsorted(classes, seen, "right").astype(np.int32)


def _refined(total: np.ndarray) -> np.ndarray:
    """The place of a mixed prediction in the refinement table."""
    return ((total + 12) * ((STEPS - 1) / 24) + 0.5).astype(np.int32)


class Mixer:
    """Gated mixing of the four contexts' predictions.

    ``pairs`` has the zeros and ones that followed each byte pair (``key``: pair and bits so far).
    """

    def __init__(self, pairs: pa.Table):
        key, seen = pairs["key"].to_numpy(), np.stack([pairs["zeros"].to_numpy(), pairs["ones"].to_numpy()], 1)
        known, at = np.unique(key // 256, return_inverse=True)
        self.place = np.full(BYTES**2, len(known), dtype=np.int32)  # the last place has no counts
        self.place[known] = np.arange(len(known))
        two = np.zeros((len(known) + 1, 256, 2), dtype=np.float32)
        two[at, key % 256] = seen
        one = np.zeros((BYTES, 256, 2), dtype=np.float32)
        np.add.at(one, (key // 256 // BYTES, key % 256), seen)
        self.odds, self.levels = [_odds(one).ravel(), _odds(two).ravel()], [_levels(one).ravel(), _levels(two).ravel()]
        self.weights = np.tile([0.05, 0.1, 0.35, 0.5], (GATES, 1))
        self.shift = np.zeros((GATES, STEPS))

    def places(self, block: _Block) -> list[np.ndarray]:
        """Where the predictions from the last byte and the last two stand for each bit."""
        return [block.pair // BYTES * 256 + block.node, self.place[block.pair] * np.int64(256) + block.node]

    def learn(self, cells: np.ndarray, n: np.ndarray) -> None:
        """Fit the weights, then the refinement, to how often each cell of predictions met each bit."""
        bit, rest = cells % 2, cells // 2
        x = np.stack([rest // LEVELS**k % LEVELS for k in range(4)], 1) * (2 * REACH / (LEVELS - 1)) - REACH
        x *= (2 * bit - 1)[:, None]  # from the odds of the present bit to those of a one
        gate = rest // LEVELS**4
        for g in np.unique(gate):
            mine, start = gate == g, self.weights[g].copy()
            for _ in range(20):  # Newton steps, held near the start where a gate has few bits
                p = 1 / (1 + np.exp(-np.clip(x[mine] @ self.weights[g], -12, 12)))
                slope = x[mine].T @ (n[mine] * (bit[mine] - p)) - 10 * (self.weights[g] - start)
                curve = (x[mine] * (n[mine] * p * (1 - p))[:, None]).T @ x[mine] + 10 * np.eye(4)
                self.weights[g] += np.clip(np.linalg.solve(curve, slope), -0.2, 0.2)
        total = np.clip((x * self.weights[gate]).sum(1), -12, 12)
        step = _refined(total)
        p = 1 / (1 + np.exp(-total))
        met, meant = np.zeros((2, GATES, STEPS, 2))
        np.add.at(met, (gate, step, bit), n)
        np.add.at(meant, (gate, step), np.stack([n * (1 - p), n * p], 1))
        self.shift = np.log((met[..., 1] + 1) / (met[..., 0] + 1)) - np.log((meant[..., 1] + 1) / (meant[..., 0] + 1))

    def log10(self, block: _Block) -> np.ndarray:
        """The log10 probability of every row's word after its ending, the closing space included."""
        alone = block.beginnings()
        classes = len(SEEN_AFTER) + 1
        gates = _gates(alone.seen.sum(1), SEEN) * classes
        gate = gates[alone.group]
        sign = 2 * block.bit.astype(np.float32) - 1
        one, two = (self.odds[k][at] for k, at in enumerate(self.places(block)))
        word = _odds(alone.seen)
        weights = self.weights.T.astype(np.float32)
        # All from here on are log odds of the bit that comes, not of a one.
        mixed = np.concatenate([
            (weights[0][gate + c] * one + weights[1][gate + c] * two + (weights[2][gates + c] * word)[alone.group]) * sign for c in range(classes)])
        shift = np.concatenate([-self.shift[:, ::-1].ravel(), self.shift.ravel()]).astype(np.float32)
        gate += block.bit * np.int32(GATES)
        weight = np.tile(weights[3], 2)
        found = np.zeros(len(block.n))
        for some in block.beginnings_after():
            at, counted = some.bits()
            seen, group = some.counts.seen, some.counts.group
            last = some.each(_gates(seen.sum(1), SEEN_AFTER)[group], _gates(some.n, SEEN_AFTER), counted)
            total = some.each(_odds(seen)[group] * sign[some.some], _odds(np.stack([0 * some.n, some.n], 1)), counted)
            gates = gate[at] + last
            total *= weight[gates]
            total += mixed[last * np.int64(len(sign)) + at]
            np.clip(total, -12, 12, out=total)
            total += shift[gates * STEPS + _refined(total)]
            found[some.rows] = -np.add.reduceat(np.log(1 + np.exp(-total)), np.cumsum(some.sizes) - some.sizes, dtype=float)
        return found / np.log(10)


def _count_predictions(mixer):
    """How often each combination of gate and rounded log odds met each bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GATES * LEVELS**4 * 2)
        for block in _each_block(batches):
            alone = block.beginnings()
            # What a word adds to the counts itself is taken out of them again.
            gate = (_gates(alone.seen.sum(1) - 1, SEEN) * (len(SEEN_AFTER) + 1))[alone.group]
            cell = _levels(alone.seen).ravel()[alone.group * 2 + block.bit]
            for k, at in reversed(list(enumerate(mixer.value.places(block)))):
                cell = cell * LEVELS + mixer.value.levels[k][at * 2 + block.bit]
            cell = (cell + gate * np.int32(LEVELS**4)) * 2 + block.bit
            for some in block.beginnings_after():
                at, counted = some.bits()
                seen, group = some.counts.seen, some.counts.group
                own = np.stack([0 * some.n, some.n], 1)
                last = _gates(seen.sum(1) - 1, SEEN_AFTER)[group] * LEVELS**4 + _levels(seen).ravel()[group * 2 + block.bit[some.some]] * LEVELS**3
                alone = _gates(some.n - 1, SEEN_AFTER) * LEVELS**4 + _levels(own)[:, 1] * LEVELS**3
                np.add.at(total, cell[at] + 2 * some.each(last, alone, counted), np.repeat(some.n.astype(float), some.sizes))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells].astype(np.int64))], ["cell", "n"])

    return run


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of every text and its end (the empty word), the ending of the word before each, and the texts' offsets."""
    words, offsets = split_words(texts)
    known = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([""])])
    token = np.insert(words.indices.to_numpy(), offsets[1:], len(known) - 1)
    offsets = offsets + np.arange(len(offsets))
    edges = np.frombuffer(known.buffers()[1], dtype=np.int32)[: len(known) + 1]
    data = np.concatenate([np.zeros(2, dtype=np.int32), np.frombuffer(known.buffers()[2] or b"", dtype=np.uint8)[: edges[-1]]])
    ending = data[edges[1:] + 1] * 256 + np.where(np.diff(edges) > 1, data[edges[1:]], 0)
    after = np.roll(ending[token], 1)
    after[offsets[:-1]] = 0
    return pa.DictionaryArray.from_arrays(pa.array(token), known), after, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=8 << 20):
        words, after, offsets = _tokens(batch.column("text"))
        learnt = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(offsets))
        row, found = pd.factorize(after * np.int64(len(words.dictionary)) + words.indices.to_numpy())
        n = np.bincount(row, learnt, len(found)).astype(np.int64)
        word, after = found % len(words.dictionary), (found // len(words.dictionary)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(word)), pa.array(after), pa.array(n)], ["word", "after", "n"])


def _chances(mixer):
    """The probability of every word after each ending, and how often the word was learnt from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            hashed = pd.util.hash_array(np.array(block.words, dtype=object), categorize=False)[block.word] ^ _salt(block.after)
            chance = 10 ** np.maximum(mixer.value.log10(block), -250)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed.view(np.int64)), pa.array(block.total[block.word].astype(np.int64)), pa.array(block.n), pa.array(chance)],
                ["hash", "n", "uses", "chance"])

    return run


def _spelling(words: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, Mixer]:
    """Blocks of all ``words(word, after, n)`` in order, and a mixer that has learnt from those with a count."""
    ended = F.concat("word", F.lit(" "))  # as the words are coded
    ordered = words.select("word", "after", "n").repartitionByRange(ended).sortWithinPartitions(ended)
    shape = "block long, words array<string>, items array<long>, after array<int>, n array<long>, tokens long, distinct long"
    rows = saved(ordered.mapInArrow(_sort_words(block_rows), shape), "blocks")
    counted = saved(rows.mapInArrow(_count_bits, "block long, key long, zeros double, ones double"), "bits")
    sums = [F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")]
    pairs = counted.where("block IS NULL").groupBy("key").agg(*sums).toArrow()  # bounded by the alphabet
    edges = counted.where("block IS NOT NULL")
    shared = edges.groupBy("key").agg(*sums, F.count("*").alias("blocks")).where("blocks > 1")
    shared = edges.select("block", "key").join(shared, "key").groupBy("block").agg(F.collect_list(F.struct("key", "zeros", "ones")).alias("shared"))
    rows = saved(rows.join(shared, "block", "left"), "spelling")

    mixer = Mixer(pairs)
    held = words.sparkSession.sparkContext.broadcast(mixer)
    cells = rows.mapInArrow(_count_predictions(held), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    mixer.learn(cells["cell"].to_numpy(), cells["n"].to_numpy())
    return rows, mixer


def _repeats(words: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every word, its share among the words before it in the same text."""
    order = np.lexsort((words, owner))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(owner[order]) != 0)
    place = np.arange(len(words))
    before = np.empty(len(words))
    before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return before / np.maximum(place - starts[owner], 1)


def _scores(head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = head.value  # sorted hashes; known, log10(n + 0.1) and chance of each
        for batch in blocks(batches):
            words, after, offsets = _tokens(batch.column("text"))
            hashed, sizes = (hash_words(words) ^ _salt(after)).view(np.int64), np.diff(offsets)
            at = np.minimum(np.searchsorted(known, hashed), max(len(known) - 1, 0))
            hit = known[at] == hashed if len(known) else np.zeros(len(hashed), dtype=bool)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            own = OWN_WORDS * _repeats(words.indices.to_numpy(), owner, offsets[:-1])
            found = values[at[hit]]
            found[:, 2] = np.log10(own[hit] + (1 - OWN_WORDS) * found[:, 2])
            sums = [np.bincount(owner[hit], found[:, k], len(sizes)).astype(float) for k in range(3)]
            edges = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=len(sizes)))]).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(hashed[~hit]), pa.array(own[~hit].astype(np.float32))], ["hash", "own"])
            rest = pa.ListArray.from_arrays(edges, rest)
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), n_bytes, pa.array(sizes), *map(pa.array, sums), rest],
                ["doc_id", "held_out", "n_bytes", "n_tokens", "known", "base", "cost", "rest"])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """The probability of every text of ``docs(doc_id, text)`` under models of nine tenths of them.

    Returns ``doc_id``, ``held_out`` (not learnt from), ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability from smoothed
    word counts), ``score`` (from the mixed model), ``n_bytes`` (of the text in UTF-8) and
    ``bits_per_byte`` (the score as bits for each of them; null for empty texts).  Null texts count as
    empty: an end only.  Repeated rows count repeatedly; a null ``doc_id`` is learnt from.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), _held_out("doc_id").alias("held_out"))
    words = texts.mapInArrow(_count, "word string, after int, n long").groupBy("word", "after").agg(F.sum("n").alias("n"))
    spelling, mixer = _spelling(words)
    tokens, distinct = spelling.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    chance = _chances(spark.sparkContext.broadcast(mixer))
    costs = saved(spelling.mapInArrow(chance, "hash long, n long, uses long, chance double"), "costs")

    log = F.log10(F.col("n") + 0.1)
    head = costs.orderBy(F.desc("uses"), "hash").limit(HEAD_WORDS).select("hash", (F.col("n") > 0).cast("double").alias("known"), log.alias("base"), "chance")
    top = head.toPandas().sort_values("hash")
    held = spark.sparkContext.broadcast((top["hash"].to_numpy(), top[["known", "base", "chance"]].to_numpy()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, held_out boolean, n_bytes long, n_tokens long, known double, base double, cost double, rest array<struct<hash: long, own: float>>"
    parts = saved(texts.mapInArrow(_scores(held), shape).withColumn("row", F.monotonically_increasing_id()), "parts")

    rare = parts.select("row", F.inline("rest")).join(costs, "hash").groupBy("row").agg(
        F.sum((F.col("n") > 0).cast("double")).alias("known2"), F.sum(log).alias("base2"),
        F.sum(F.log10(F.col("own") + (1 - OWN_WORDS) * F.col("chance"))).alias("cost2"))
    all_ = parts.drop("rest").join(saved(rare, "rare"), "row", "left")

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(f"{name}2", F.lit(0.0))

    smooth = float(np.log10(tokens + 0.1 * (distinct + 1)))
    scored = all_.select(
        "doc_id", "held_out", "n_tokens", total("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total("base") - F.col("n_tokens") * smooth).alias("base_score"),
        total("cost").alias("score"), "n_bytes")
    bits = -F.col("score") * float(np.log2(10)) / F.col("n_bytes")
    return scored.withColumn("bits_per_byte", F.when(F.col("n_bytes") > 0, bits))
