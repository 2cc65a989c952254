"""Fill-in-the-middle training texts: prefix, suffix, then the middle to predict.

Cuts fall between units, characters or words, but texts are stored as UTF-8
bytes, where units have different widths. A learned rank index leads from the
number of a unit to its byte: straight segments are fitted to the offsets of all
unit boundaries, so that no prediction is off by more than ``ERROR`` bytes, and the
stored residual of a boundary makes its prediction exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.words import slices, text_bytes

#: Largest difference between a predicted and a real offset; residuals fit into one byte.
ERROR = 127
#: Bytes of text whose boundaries are fitted at once, so that memory does not depend on the length of a text.
BLOCK = 1 << 20

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
UNITS = ("character", "word")


@dataclass
class RankIndex:
    """Byte offset of every boundary by its rank: straight segments and a residual for each boundary."""

    rank: np.ndarray
    offset: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def offset_of(self, rank: np.ndarray) -> np.ndarray:
        """Exact byte offsets of the boundaries with these ranks."""
        segment = np.searchsorted(self.rank, rank, side="right") - 1
        predicted = self.offset[segment] + np.floor((rank - self.rank[segment]) * self.slope[segment]).astype(np.int64)
        return predicted + self.residual[rank]


def _fit(offsets: np.ndarray) -> RankIndex:
    """Segments through increasing offsets, halved until every residual is within ``ERROR``."""
    residual = np.zeros(len(offsets), np.int8)
    done = []
    start, end = np.array([0]), np.array([len(offsets)])
    while len(start):
        size = end - start
        slope = (offsets[end - 1] - offsets[start]) / np.maximum(size - 1, 1)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = step + np.repeat(start, size)
        off = offsets[at] - np.repeat(offsets[start], size) - np.floor(step * np.repeat(slope, size)).astype(np.int64)
        good = np.maximum.reduceat(np.abs(off), np.cumsum(size) - size) <= ERROR
        fitted = np.repeat(good, size)
        residual[at[fitted]] = off[fitted]
        done.append((start[good], slope[good]))
        start, end = start[~good], end[~good]
        middle = (start + end) // 2
        start, end = np.concatenate([start, middle]), np.concatenate([middle, end])
    rank, slope = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(rank)
    return RankIndex(rank[order], offsets[rank[order]], slope[order], residual)


def _boundaries(data: np.ndarray, text_start: np.ndarray, begin: int, unit: str) -> np.ndarray:
    """Offsets in [begin, begin + BLOCK) at which a unit begins."""
    block = data[begin : begin + BLOCK]
    if unit == "character":
        return np.flatnonzero((block & 0xC0) != 0x80) + begin
    before = data[max(begin - 1, 0) : begin + len(block) - 1]
    space = lambda x: (x == 0x20) | ((x >= 0x09) & (x <= 0x0D))
    starts = np.zeros(len(block), bool)
    starts[len(block) - len(before) :] = ~space(block[len(block) - len(before) :]) & space(before)
    own = text_start[np.searchsorted(text_start, begin) : np.searchsorted(text_start, begin + len(block))]
    starts[own - begin] = True
    return np.flatnonzero(starts) + begin


def rank_index(data: np.ndarray, text_start: np.ndarray, unit: str = "character") -> tuple[RankIndex, np.ndarray]:
    """The index of all unit boundaries in the bytes of some texts, and the rank of each text's first one.

    ``text_start`` holds the offset of each text and, last, the number of bytes. The end of the
    bytes is a boundary too.
    """
    parts, first, ranks = [], [], 0
    for begin in range(0, max(len(data), 1), BLOCK):
        offsets = _boundaries(data, text_start, begin, unit)
        own = text_start[np.searchsorted(text_start, begin) : np.searchsorted(text_start, begin + BLOCK)]
        own = own[own < len(data)]
        first.append(np.searchsorted(offsets, own) + ranks)
        if begin + BLOCK >= len(data):
            offsets = np.append(offsets, len(data))
        if len(offsets):
            part = _fit(offsets)
            part.rank += ranks
            parts.append(part)
            ranks += len(offsets)
    index = RankIndex(*[np.concatenate([getattr(part, name) for part in parts]) for name in ("rank", "offset", "slope", "residual")])
    first = np.concatenate(first)
    return index, np.append(first, np.full(len(text_start) - len(first), ranks - 1))


def _draws(id: Column, seed: str) -> list[Column]:
    """Four numbers below 2**32 that follow from a row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    texts: DataFrame,
    id: str,
    text: str,
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>"),
    unit: str = "character",
    percent: int = 90,
    suffix_first: int = 20,
    seed: str = "1",
) -> DataFrame:
    """Rearrange texts for fill-in-the-middle training: ``id``, n, form, prefix, middle, output.

    Two cuts between units, each drawn evenly from all n + 1 boundaries, part a text into
    prefix, middle and suffix. ``percent`` of the texts are rearranged: the form ``psm``
    is prefix, suffix, middle, and ``spm``, ``suffix_first`` percent of them, is suffix, prefix, middle,
    each part after its marker. The others keep their text, form ``plain``, and so do empty
    texts and texts that hold a marker; their prefix and middle, numbers of units, are null.
    Draws follow from ``seed`` and the id, so repeated ids draw alike and a null id counts as empty.

    A null text is empty. A word is a run of characters other than ASCII white space with
    the white space that follows; white space at the start of a text is a unit of its own. Other columns
    are ignored; without rows the result is empty.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    prepare(texts.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    first, second, rearranged, order = _draws(F.col(id), seed)
    plain = (whole == "") | (rearranged % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains(whole, F.lit(marker))
    form = F.when(plain, PLAIN).when(order % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    rows = texts.select(F.col(id).alias("id"), whole.alias("text"), first.alias("first"), second.alias("second"), form.alias("form"))
    start, back, last = (marker.encode() for marker in markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, text_start = text_bytes(part.column("text"))
                index, rank = rank_index(data, text_start, unit)
                n = np.diff(rank)
                draws = np.stack([part.column(name).to_numpy() % (n + 1) for name in ("first", "second")])
                low, high = draws.min(0), draws.max(0)
                edges = np.stack([text_start[:-1], index.offset_of(rank[:-1] + low), index.offset_of(rank[:-1] + high), text_start[1:]], 1)
                forms, raw, out = part.column("form").to_pylist(), memoryview(data), []
                for kind, (a, b, c, d) in zip(forms, edges.tolist()):
                    if kind == PLAIN:
                        out.append(bytes(raw[a:d]))
                    elif kind == PREFIX_FIRST:
                        out.append(b"".join((start, raw[a:b], back, raw[c:d], last, raw[b:c])))
                    else:
                        out.append(b"".join((back, raw[c:d], start, raw[a:b], last, raw[b:c])))
                whole = np.array([kind == PLAIN for kind in forms])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(n),
                        part.column("form"),
                        pa.array(low, mask=whole),
                        pa.array(high - low, mask=whole),
                        pa.array(out, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n", "form", "prefix", "middle", "output"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(cut, f"id {kind}, n long, form string, prefix long, middle long, output string")
    return done.withColumnRenamed("id", id)


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, "|".join(re.escape(marker) for marker in markers))
    prefix, suffix = F.when(form == PREFIX_FIRST, parts[1]).otherwise(parts[2]), F.when(form == PREFIX_FIRST, parts[2]).otherwise(parts[1])
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, parts[3], suffix))
