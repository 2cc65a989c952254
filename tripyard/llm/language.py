"""Language identification that weighs text against what is known about its origin.

Four kinds of evidence are combined by Bayes' rule: how likely the text is in
each language, the language that its markup declares, and prior shares of
languages for its host. Host shares come from the corpus itself and are smoothed
towards those of the address suffix, which are smoothed towards those of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.words import slices, text_bytes
from tripyard.operators.joins import broadcast_checked

UNKNOWN = "und"
FEATURES = 1 << 14
#: Weight of the log-likelihood of one letter triple; triples overlap, so they are not independent evidence.
TEXT_WEIGHT = 0.25
#: Chance that a declared language is right.
DECLARED_RIGHT = 0.9
#: Rows that the next wider group counts for when a group's shares are smoothed.
SMOOTHING = 5.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[:0x41] = 0x20  # white space, digits and marks only separate words


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all texts, and the text of each; triples of separators alone are left out.

    Each text stands between separators, so that a single letter makes a triple too.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(column, ""), " ", ""))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = _LOWER[data]
    code = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = (text[:-2] == text[2:]) & ((codes[1:-1] != 0x20) | (codes[2:] != codes[:-2]))
    return ((code[kept] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), text[:-2][kept]


def language_profiles(labelled: DataFrame, text: str, language: str, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probability of every hashed letter triple in each language, and last in no known language.

    Learned from all rows of ``labelled`` whose ``language`` is one of ``languages``; other rows are ignored.
    """
    prepare(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                number = np.array([languages.index(x) for x in part.column("language").to_pylist()], np.int64)
                triple, row = _triples(part.column("text"))
                total += np.bincount(number[row] * FEATURES + triple, minlength=total.size).reshape(total.shape)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total.ravel()[found])], ["feature", "n"])

    rows = labelled.where(F.col(language).isin(*languages)).select(F.col(text).alias("text"), F.col(language).alias("language"))
    counted = rows.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), FEATURES), 0.5)
    counts.ravel()[counted["feature"].to_numpy()] += counted["n"].to_numpy()
    known = np.log(counts / counts.sum(1, keepdims=True))
    return np.vstack([known, np.full((1, FEATURES), -np.log(FEATURES))])


def identify_languages(
    texts: DataFrame, id: str, text: Column, declared: Column, host: Column, suffix: Column, profiles: np.ndarray, languages: tuple[str, ...]
) -> DataFrame:
    """The language of every row: ``id``, language, confidence.

    ``declared``, ``host`` and ``suffix`` may be null or unknown, which is no
    evidence. The language is ``und`` for texts that are likelier in no known language,
    and for null texts and those without letters, whatever else is known. Each row gets a result,
    repeated rows too; no rows give none. Other columns are ignored.
    """
    prepare(texts.sparkSession)
    table = profiles.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                triple, row = _triples(part.column("text"))
                likely = np.stack([np.bincount(row, one[triple], part.num_rows) for one in table], 1) * TEXT_WEIGHT
                letters = np.bincount(row, minlength=part.num_rows) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * likely.shape[1]), pa.array(likely.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "declared", "host", "suffix")), lists, pa.array(letters)],
                    ["id", "declared", "host", "suffix", "likely", "letters"],
                )

    names = [*languages, UNKNOWN]
    kind = texts.schema[id].dataType.simpleString()
    origin = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = texts.select(F.col(id).alias("id"), text.alias("text"), declared.alias("declared"), origin(host).alias("host"), origin(suffix).alias("suffix"))
    scored = rows.mapInArrow(score, f"id {kind}, declared string, host string, suffix string, likely array<double>, letters boolean").checkpoint()

    stated = F.lit(np.log(DECLARED_RIGHT)), F.lit(np.log((1 - DECLARED_RIGHT) / max(1, len(names) - 1)))
    said = F.when(F.col("declared").isin(*languages), F.col("declared"))
    claim = F.array(*[F.when(said == name, stated[0]).when(said.isNotNull(), stated[1]).otherwise(0.0) for name in names])
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    numbered = lambda scores: F.array_max(F.transform(scores, lambda s, i: F.struct(s.alias("score"), (-i).alias("number"))))
    told = scored.withColumn("evidence", add(F.col("likely"), claim)).withColumn("first", -numbered(F.col("evidence"))["number"])

    counts = [F.count_if(F.col("first") == i).cast("double").alias(f"n{i}") for i in range(len(names))]
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))]
    hosts = told.where("letters").groupBy("suffix", "host").agg(*counts).checkpoint()
    everywhere = hosts.agg(*sums).first()
    total = sum(x or 0 for x in everywhere)
    share = F.array(*[F.lit(((x or 0) + 1) / (total + len(names))) for x in everywhere])

    def smoothed(wider: Column) -> Column:
        own = F.array(*[F.col(f"n{i}") for i in range(len(names))])
        size = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0.0))
        return F.zip_with(own, wider, lambda n, w: (n + SMOOTHING * w) / (size + SMOOTHING))

    suffixes = hosts.groupBy("suffix").agg(*sums).select("suffix", smoothed(share).alias("wider"))
    priors = hosts.join(suffixes, "suffix").select("suffix", "host", smoothed(F.col("wider")).alias("prior")).checkpoint()
    fused = told.join(broadcast_checked(priors)[0], ["suffix", "host"], "left").withColumn(
        "evidence", add(F.col("evidence"), F.transform(F.coalesce("prior", share), lambda p: F.log(p)))
    )
    best = fused.withColumn("best", numbered(F.col("evidence")))
    confidence = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.exp(e - F.col("best.score")))
    name = F.get(F.array(*[F.lit(n) for n in names]), -F.col("best.number"))
    return best.select(
        F.col("id").alias(id),
        F.when(F.col("letters"), name).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("letters"), confidence).otherwise(1.0).alias("confidence"),
    )


def visible_text(html: Column) -> Column:
    """The text of a web page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The main language that the ``html`` tag declares, in lower case; empty without one."""
    return F.lower(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1))


def host_of(url: Column) -> Column:
    """The host name of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
