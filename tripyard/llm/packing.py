"""Packing of tokenised documents into training sequences of a fixed length.

Tokens come from a public tokenizer file. Documents longer than a sequence are
cut; the pieces are packed by hierarchical best fit: tasks pack their own
pieces, nearly full sequences are final, and the others are merged as items of
the next round, which fewer tasks pack again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import Words, hash_spans, slices, word_spans
from tripyard.llm.cluster import prepare

#: Id that ends every document.
END = 1
#: Items that one task packs in a round.
TASK_ITEMS = 50_000
#: Distinct words whose ids a worker remembers.
MEMORY = 1 << 20
#: Words that the tokenizer encodes in one call, and how many of them may form one text.
ENCODED, JOINED = 10_000, 100

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Bytes of words that only hold Latin letters: ASCII or U+00C0 to U+017F, whose first byte is one of three.
_LATIN = _LETTER.copy()
_LATIN[0x80:0xC0] = _LATIN[0xC3:0xC6] = True


class WordIds:
    """Token ids of texts, from one call of the tokenizer for each distinct word.

    The tokenizer never joins text across white space, nor a closing mark to
    the ASCII letter or digit before it, so ids of words add up to those of the text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.start = np.full(1, END, np.uint32), np.array([0, 1])

    def _remember(self, words: Words, first: np.ndarray) -> np.ndarray:
        """Numbers of new words, which begin at ``first``; few are encoded at once, since encodings take far more memory than ids."""
        others = np.concatenate([[0], np.cumsum(~_LATIN[words.data])])
        plain = others[words.end[first]] == others[words.start[first]]
        first = np.concatenate([first[plain], first[~plain]])
        letters, data = int(plain.sum()), words.data.tobytes()
        ids, sizes = [self.ids], []
        for low, high, encode in ((0, letters, self._encode_letters), (letters, len(first), self._encode)):
            for at in range(low, high, ENCODED):
                some = first[at : min(at + ENCODED, high)]
                found, size = encode([data[a:b] for a, b in zip(words.start[some].tolist(), words.end[some].tolist())])
                ids.append(found)
                sizes.append(size)
        numbers = np.empty(len(first), np.int64)
        numbers[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(first)) + len(self.start) - 1
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(ids)
        return numbers

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _encode_letters(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of Latin letters, which are encoded faster as texts of many words.

        The tokenizer numbers the words that it finds in a text. If it takes a word
        apart, there are more of them than were joined, and these are encoded one by one.
        """
        texts = [b" ".join(words[at : at + JOINED]).decode("utf-8", "replace") for at in range(0, len(words), JOINED)]
        ids, sizes = [], []
        for at, encoding in enumerate(self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            joined = words[at * JOINED : (at + 1) * JOINED]
            found, size = np.array(encoding.ids, np.uint32), np.bincount(np.array(encoding.word_ids, np.int64))
            if len(size) != len(joined):
                found, size = self._encode(joined)
            ids.append(found)
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``END``, and the place where each text begins."""
        words = _split_marks(column)
        distinct, first, each = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self.number = np.insert(self.number, at[new], self._remember(words, first[new]))
            self.known = np.insert(self.known, at[new], distinct[new])
            at = np.searchsorted(self.known, distinct)
        place = self.number[at][each]
        place = np.insert(place, words.first[1:], 0)  # word 0 is the end of a text
        length = self.start[place + 1] - self.start[place]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.start[place] - before[:-1], length) + np.arange(before[-1])]
        return ids, before[words.first + np.arange(len(words.first))]


def _split_marks(column: pa.Array) -> Words:
    """All words, with a closing mark split off where an ASCII letter or digit stands before it."""
    data, offsets, start, end = word_spans(column)
    last = data[np.maximum(end - 1, 0)] if len(end) else np.zeros(0, np.uint8)
    before = data[np.maximum(end - 2, 0)] if len(end) else last
    plain = _LETTER[before] | ((before >= ord("0")) & (before <= ord("9")))
    at = np.flatnonzero(np.isin(last, np.frombuffer(b".,;:!?", np.uint8)) & plain & (end - start > 1))
    whole = end[at]
    end[at] -= 1
    start, end = np.insert(start, at + 1, whole - 1), np.insert(end, at + 1, whole)
    return Words(data, offsets, start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


_word_ids: dict[str, WordIds] = {}


def tokenize(texts: DataFrame, id: str, text: str, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity`` tokens.

    Returns ``id``, piece (from 0), start (the text's ids before the piece),
    length and ids (little-endian unsigned 32-bit). Every text ends with id 1; a
    null text has no other. ``tokenizer`` is a tokenizer file that all
    executors can read; pieces of repeated rows repeat. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _word_ids:
            _word_ids[tokenizer] = WordIds(tokenizer)
        encoder = _word_ids[tokenizer]
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part.column("text"))
                _encode_marked(encoder, part.column("text"), rows := {})
                if rows:
                    each = [rows.get(i, ids[first[i] : first[i + 1]]) for i in range(part.num_rows)]
                    ids, first = np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
                size = np.diff(first)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                ends = np.cumsum(length)
                data = ids.astype("<u4", copy=False)
                binary = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), binary],
                    ["id", "piece", "start", "length", "ids"],
                )

    prepare(texts.sparkSession)
    kind = texts.schema[id].dataType.simpleString()
    rows = texts.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id)


def _encode_marked(encoder: WordIds, column: pa.Array, rows: dict[int, np.ndarray]) -> None:
    """Texts that hold the tokenizer's own special marks, encoded as a whole: those marks are matched by case."""
    import pyarrow.compute as pc

    for i in np.flatnonzero(pc.fill_null(pc.match_substring(column, "<|"), False).to_numpy(zero_copy_only=False)):
        ids = encoder.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids
        rows[int(i)] = np.array([*ids, END], np.uint32)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest first, each in the fullest bin that still holds it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set if a bin has room for exactly r
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, number = capacity, opened
            opened += 1
        bins[i], offsets[i] = number, capacity - room
        if room > size:
            free |= 1 << (room - size)
            open_bins[room - size].append(number)
    return bins, offsets


_BIN = "size long, members array<struct<item:long,offset:long>>"


def _pack_partition(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes, members = table["size"].to_numpy(), table["members"].combine_chunks()
        starts, flat = members.offsets.to_numpy(), members.values
        item, offset = flat.field("item").to_numpy(), flat.field("offset").to_numpy()
        order = np.lexsort((item[starts[:-1]], sizes))
        place, shift = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        place[order], shift[order] = best_fit(sizes[order], capacity)
        by_bin = np.lexsort((shift, place))
        count = np.diff(starts)[by_bin]
        before = np.cumsum(count) - count
        at = np.repeat(starts[:-1][by_bin] - before, count) + np.arange(count.sum())
        number = place.max() + 1
        ends = np.concatenate([[0], np.cumsum(np.bincount(place[by_bin], count, number))]).astype(np.int32)
        struct = pa.StructArray.from_arrays([pa.array(item[at]), pa.array(offset[at] + np.repeat(shift[by_bin], count))], ["item", "offset"])
        out = pa.RecordBatch.from_arrays([pa.array(np.bincount(place, sizes, number).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), struct)], ["size", "members"])
        for start in range(0, number, 10_000):
            yield out.slice(start, 10_000)

    return pack


def pack(items: DataFrame, item: str, size: str, capacity: int = 4096, slack: int = 8) -> DataFrame:
    """Pack items into as few bins of ``capacity`` as hierarchical best fit can: item, sequence_id, offset.

    ``item`` is a unique whole number and ``size`` lies between 1 and
    ``capacity``. Offsets are gapless from 0 in every bin. A bin is final once
    its free room is at most ``slack``. The other bins are the items of the next
    round, in which fewer tasks, each of at most ``TASK_ITEMS`` items, pack
    them; rounds end when they no longer save bins.
    """
    prepare(items.sparkSession)
    left = items.select(F.col(size).cast("long").alias("size"), F.array(F.struct(F.col(item).cast("long").alias("item"), F.lit(0).cast("long").alias("offset"))).alias("members"))
    count, done = left.count(), []
    while True:
        tasks = -(-count // TASK_ITEMS) or 1
        packed = left.repartition(tasks).mapInArrow(_pack_partition(capacity), _BIN).checkpoint()
        full = F.col("size") >= capacity - slack
        done.append(packed.where(full))
        left = packed.where(~full)
        before, count = count, left.count()
        if tasks == 1 or count > 0.99 * before:
            done.append(left)
            break
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionByName(more)
    return bins.select(F.array_min(F.transform("members", lambda m: m["item"])).alias("sequence_id"), F.explode("members").alias("member")).select(
        F.col("member.item").alias("item"), "sequence_id", F.col("member.offset").alias("offset")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    Full pieces are sequences of their own. The pieces are written to the
    checkpoint folder once, so pass only the columns that are needed.
    """
    prepare(pieces.sparkSession)
    stored = pieces.withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    placed = pack(stored.where(F.col("length") < capacity), "_item", "length", capacity)
    alone = stored.where(F.col("length") >= capacity).withColumns({"sequence_id": F.col("_item"), "offset": F.lit(0).cast("long")})
    return stored.join(placed.withColumnRenamed("item", "_item"), "_item").unionByName(alone).drop("_item")
