"""Token ids of words, from a tokenizer made up for the test."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tripyard.llm import packing
from tripyard.llm.packing import END, WordIds


class Letters:
    """Encodes each byte as itself, and few words in one call."""

    def encode_batch_fast(self, texts, add_special_tokens):
        assert len(texts) <= 7 and not add_special_tokens
        return [SimpleNamespace(ids=list(text.encode())) for text in texts]


def test_few_words_are_encoded_at_once(monkeypatch):
    monkeypatch.setattr(packing, "ENCODED", 7, raising=False)
    monkeypatch.setattr(packing, "MEMORY", 60)
    encoder = WordIds.__new__(WordIds)
    encoder.tokenizer = Letters()
    encoder.forget()
    random = np.random.default_rng(5)
    for _ in range(20):
        texts = [" ".join(f"w{i}" for i in random.integers(0, 90, random.integers(0, 9))) for _ in range(5)] + [None]
        ids, first = encoder.encode(pa.array(texts, pa.string()))
        got = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        assert got == [[*(text or "").replace(" ", "").encode(), END] for text in texts]


class Spaced(Letters):
    """Encodes joined words too, and takes words apart after each q."""

    def encode_batch(self, texts, add_special_tokens):
        parts = [text.replace("q", "q ").split() for text in texts]
        return [SimpleNamespace(ids=list("".join(p).encode()), word_ids=[i for i, w in enumerate(p) for _ in w]) for p in parts]

    def encode_batch_fast(self, texts, add_special_tokens):
        assert any("q" in text for text in texts) or not any(text.isalpha() and text < "\u0180" for text in texts)
        return super().encode_batch_fast(texts, add_special_tokens)


def test_plain_words_are_encoded_as_joined_texts(monkeypatch):
    monkeypatch.setattr(packing, "ENCODED", 7)
    monkeypatch.setattr(packing, "JOINED", 3, raising=False)
    encoder = WordIds.__new__(WordIds)
    encoder.tokenizer = Spaced()
    encoder.forget()
    for texts in (["ab c defg ab, hi", "jk ab l mn op r s", ""], ["ab aqb tu q7 é v 字", None, "qq w"]):
        ids, first = encoder.encode(pa.array(texts, pa.string()))
        got = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        assert got == [[*(text or "").replace(" ", "").encode(), END] for text in texts]
