"""Fill-in-the-middle texts against a plain version, and back to the original."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm.infill import ERROR, UNITS, fill_in_middle, rank_index, restore_text
from tripyard.llm.words import text_bytes

# Made-up texts with characters of one to four bytes, markers and odd white space.
TEXTS = [None, "", "a", "plain text", "äöü €uro 𝄞 clef", "has <P> marker", "half <S", "<", "  leads with space", "line\none\r\n", "x" * 50_000 + "€" * 50_000]


def units(text, unit):
    return list(text) if unit == "character" else re.findall(r"^[\x20\x09-\x0D]+|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)


def expected(id, text, unit):
    """Form, number of units, prefix, middle and output of one text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    parts = units(text, unit)
    n = len(parts)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", n, None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 20:
        return "spm", n, a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", n, a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", UNITS)
def test_equals_plain_version_and_restores(spark, unit):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS * 8)] + [(None, "no id", "x", 1), (3, "plain text", "x", 1), (3, "plain text", "x", 1)]
    texts = spark.createDataFrame(rows, "key long, body string, output string, n int").repartition(3)
    got = fill_in_middle(texts, "key", "body", unit=unit).withColumn("back", restore_text(F.col("output"), F.col("form"))).collect()
    want = sorted([(id, *expected(id, text, unit), text or "") for id, text, *_ in rows], key=repr)
    assert sorted([(r.key, r.form, r.n, r.prefix, r.middle, r.output, r.back) for r in got], key=repr) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_index_finds_every_boundary_of_random_texts():
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(list("ab é€\n"), random.integers(0, 60))) for _ in range(200)] + ["€" * 700_000 + "a" * 5, "a" * 3000 + "€" * 3000]
    data, start = text_bytes(pa.array(texts))
    for unit in UNITS:
        index, first = rank_index(data, start, unit)
        lengths = [len(u.encode()) for text in texts for u in units(text, unit)]
        assert index.offset_of(np.arange(first[-1] + 1)).tolist() == np.concatenate([[0], np.cumsum(lengths)]).tolist()
        assert first.tolist() == np.concatenate([[0], np.cumsum([len(units(text, unit)) for text in texts])]).tolist()
        assert np.abs(index.residual.astype(int)).max() <= ERROR


def test_no_texts(spark):
    assert fill_in_middle(spark.createDataFrame([], "id long, text string"), "id", "text").collect() == []
