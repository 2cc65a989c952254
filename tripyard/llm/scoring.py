"""Log-probability of texts under a log-bilinear language model trained on the corpus.

The model predicts each token from the two before it: their vectors, weighted by
position, are summed and multiplied with the vector of every possible next
token. It is trained by noise-contrastive estimation, which needs no
normalisation, on all training texts: every task trains a copy on its own
texts, and the copies are averaged. For scoring, the sum over all next tokens
factorises into one matrix product for all pairs of context words, so every
token gets an exactly normalised probability.

The most frequent words are predicted directly. All others are dealt to classes
by their hash: the model predicts the class, and within the class every training
word has a vector of its own, learned and normalised in the same way. The words
of a class are handled by one task, so the vocabulary grows with the corpus and
no worker holds all of it. As context, a rarer word is known by its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.cluster import prepare
from tripyard.llm.words import slices, split_words
from tripyard.session import scratch_location

#: Words that are predicted directly, classes of the others (a power of two), and the length of the vectors.
VOCABULARY, CLASSES, WIDTH = 1024, 512, 32
#: Tokens that are trained on together, noise tokens that they share, and the step size.
BATCH, NOISE, STEP = 8192, 128, 0.05
#: The same within a class, where most words are rare, and words that are normalised over at a time.
CLASS_BATCH, CLASS_STEP, CLASS_PART = 1024, 0.1, 1024
#: Tokens whose vectors stay in a core's cache, and far context words whose pairs are summed in one matrix product.
CACHED, MANY = 512, 256
#: Binary columns with the tokens of a class: twice the text's place in its slice, plus one in training texts; the word; its context.
TOKENS = {"texts": np.int32, "words": np.int64, "far": np.int16, "near": np.int16}

#: Stands for the end of a text among word hashes.
END = np.uint64(1)


@dataclass
class Model:
    """Vectors of context words and next words, weights of the two positions, and a bias for each next word.

    Words are numbered as in ``words`` (sorted hashes, ``END`` among them); the numbers after them are the classes of all other words.
    """

    words: np.ndarray
    context: np.ndarray
    target: np.ndarray
    position: np.ndarray
    bias: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        other = len(self.words) + (tokens % np.uint64(len(self.bias) - len(self.words))).astype(np.int64)
        if not len(self.words):
            return other
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, other)

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.context, self.target, self.position, self.bias)]).astype(np.float64)

    def like(self, flat: np.ndarray) -> "Model":
        """A model of the same words with other weights."""
        parts, at = [], 0
        for x in (self.context, self.target, self.position, self.bias):
            parts.append(flat[at : at + x.size].reshape(x.shape))
            at += x.size
        return Model(self.words, *parts)

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by earlier and next word for both positions, and the logarithm of the sum over next words for each pair of earlier words."""
        far = (self.context * self.position[0]) @ self.target.T
        near = (self.context * self.position[1]) @ self.target.T + self.bias
        far_most, near_most = far.max(1), near.max(1)
        total = np.exp(far - far_most[:, None]) @ np.exp(near - near_most[:, None]).T
        return far, near, np.log(total) + far_most[:, None] + near_most


def new_model(words: np.ndarray, share: np.ndarray) -> Model:
    """An untrained model that predicts each word by its share of the corpus."""
    random = np.random.default_rng(7)
    size = len(share)
    return Model(words, random.normal(0, 0.1, (size, WIDTH)), random.normal(0, 0.1, (size, WIDTH)), np.ones((2, WIDTH)), np.log(share))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each closed by ``END``, and where each text begins."""
    words = split_words(column)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def _contexts(classes: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes two places and one place before each token; before a text's start stands an end."""
    padded = np.concatenate([[end, end], classes])
    far, near = padded[:-2].copy(), padded[1:-1].copy()
    far[first[:-1]] = near[first[:-1]] = end
    second = first[:-1] + 1
    far[second[second < first[1:]]] = end
    return far, near


class Trainer:
    """Noise-contrastive training of one copy of a model, with step sizes that shrink for each weight (Adagrad)."""

    def __init__(self, model: Model, share: np.ndarray):
        self.model = Model(model.words, *(x.astype(np.float32) for x in (model.context, model.target, model.position, model.bias)))
        self.grown = [np.full_like(x, 1e-6) for x in (self.model.context, self.model.target, self.model.position, self.model.bias)]
        self.share, self.log_noise = share, np.log(share * NOISE).astype(np.float32)
        self.random = np.random.default_rng(11)
        self.seen = 0

    def learn(self, far: np.ndarray, near: np.ndarray, token: np.ndarray) -> None:
        m, n, size = self.model, len(token), len(self.share)
        noise = self.random.choice(size, NOISE, p=self.share)
        far_context, near_context = _beside(m.context * m.position[0], 1), _beside(m.context * m.position[1], 0)
        target = _beside(m.target, m.bias - self.log_noise)
        against, away = target[noise], np.zeros((NOISE, WIDTH + 2), np.float32)
        far_pull, near_pull, toward = Sums(size), Sums(size), Sums(size)
        for at in range(0, n, CACHED):
            part = slice(at, at + CACHED)
            expected = far_context.take(far[part], 0)
            expected += near_context.take(near[part], 0)
            step, half = _push(expected, against)
            away += step
            pull = _pushed(half, against)
            pull += _pull(expected, target.take(token[part], 0))
            far_pull.add(far[part], pull)
            near_pull.add(near[part], pull)
            toward.add(token[part], expected)
        toward.add(noise, away)
        pulls = [x.rows()[:, :WIDTH] for x in (far_pull, near_pull)]
        context = pulls[0] * m.position[0] + pulls[1] * m.position[1]
        position = np.stack([np.einsum("ij,ij->j", x, m.context) for x in pulls])
        steps = context, toward.rows()[:, :WIDTH], position, toward.rows()[:, WIDTH]
        for weight, grown, step in zip((m.context, m.target, m.position, m.bias), self.grown, steps):
            step = step / np.float32(n)
            grown += step * step
            weight += STEP * step / np.sqrt(grown)
        self.seen += n


def _beside(vectors: np.ndarray, last: np.ndarray | float) -> np.ndarray:
    """Vectors with one more component, and a zero that makes their length even.

    With 1 there in the expected vectors and the bias in those of words, scores hold the bias, and its steps come with those of the vectors.
    """
    out = np.zeros((len(vectors), WIDTH + 2), np.float32)
    out[:, :WIDTH], out[:, WIDTH] = vectors, last
    return out


def _pull(expected: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Steps of expected vectors towards those of the words that did follow; ``expected`` becomes the steps of these words."""
    up = (1 / (1 + np.exp(np.einsum("ij,ij->i", expected, own))))[:, None]
    expected *= up
    own *= up
    return own


def _push(expected: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of noise words away from expected vectors, and how much each pair is pushed apart, for ``_pushed``.

    That is the logistic function of the pair's score s, or (1 + tanh(s / 2)) / 2. One more noise word, whose
    hyperbolic tangent is always 1, adds the constant part to all sums.
    """
    one = np.zeros((1, noise.shape[1]), np.float32)
    one[0, WIDTH] = 100
    half = expected @ np.concatenate([noise / 2, one]).T
    np.tanh(half, out=half)
    away = half.T @ expected
    return (away[:-1] + away[-1]) / -2, half


def _pushed(half: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Steps of expected vectors away from noise words."""
    return half @ (np.concatenate([noise, noise.sum(0, keepdims=True)]) / -2)


class Sums:
    """Sums of vectors by the number of the word that they belong to."""

    # Two neighbouring components are added at a time, as the parts of a complex number.

    def __init__(self, size: int):
        self.total = np.zeros(size * (WIDTH + 2) // 2, np.complex64)

    def add(self, word: np.ndarray, vectors: np.ndarray) -> None:
        width = vectors.shape[1] // 2
        np.add.at(self.total, ((word * width)[:, None] + np.arange(width)).ravel(), vectors.view(np.complex64).ravel())

    def rows(self) -> np.ndarray:
        return self.total.view(np.float32).reshape(-1, WIDTH + 2)


def train(texts: DataFrame, model: Model, share: np.ndarray) -> Model:
    """Train copies of a model on the texts of each task and average them by the number of tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, end = Trainer(model, share), int(model.classes(np.array([END]))[0])
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = _tokens(part.column("text"))
                classes = model.classes(tokens)
                far, near = _contexts(classes, first, end)
                for at in range(0, len(tokens), BATCH):
                    trainer.learn(far[at : at + BATCH], near[at : at + BATCH], classes[at : at + BATCH])
        if trainer.seen:
            flat = trainer.model.flat()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * trainer.seen), pa.array(np.full(len(flat), trainer.seen))], ["place", "value", "seen"]
            )

    summed = texts.select("text").mapInArrow(learn, "place long, value double, seen long").groupBy("place")
    mean = summed.agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
    if not len(mean):
        return model
    flat = np.zeros(len(mean))
    flat[mean["place"].to_numpy()] = mean["value"].to_numpy()
    return model.like(flat)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: word (hash), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                word, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(far_vectors: np.ndarray, near_vectors: np.ndarray, far: np.ndarray, near: np.ndarray, token: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Vectors of the words of one class, from its training tokens and the numbers of their context vectors; ``share`` is the words' bias."""
    random = np.random.default_rng(13)
    far_vectors, near_vectors = _beside(far_vectors, 1), _beside(near_vectors, 0)
    # Words have their share as bias and as chance to be noise, so the two cancel out.
    target, grown = _beside(np.zeros((len(share), WIDTH)), -np.log(NOISE)), np.ones((len(share), WIDTH), np.float32)
    below, order = np.cumsum(share), random.permutation(len(token))
    for at in range(0, len(token), CLASS_BATCH):
        chosen = order[at : at + CLASS_BATCH]
        expected, word = far_vectors.take(far[chosen], 0), token[chosen]
        expected += near_vectors.take(near[chosen], 0)
        noise = np.minimum(np.searchsorted(below, random.random(NOISE)), len(share) - 1)
        away = _push(expected, target[noise])[0]
        _pull(expected, target.take(word, 0))
        touched, place = np.unique(np.concatenate([word, noise]), return_inverse=True)
        sums = Sums(len(touched))
        sums.add(place, np.concatenate([expected, away]))
        step = sums.rows()[:, :WIDTH]
        all_grown = grown[touched] + step * step
        grown[touched] = all_grown
        target[touched, :WIDTH] += CLASS_STEP * step / np.sqrt(all_grown)
    return np.ascontiguousarray(target[:, :WIDTH])


def _relative(vectors: np.ndarray, target: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some words at a time: exponentials of their scores relative to the highest until then, what earlier sums shrink by, and the highest."""
    most, scores = np.full(len(vectors), -np.inf, np.float32), np.empty((len(vectors), min(CLASS_PART, len(target))), np.float32)
    for at in range(0, len(target), CLASS_PART):
        part, higher = np.ascontiguousarray(target[at : at + CLASS_PART].T), most.copy()
        for rows in (slice(x, x + CACHED // 4) for x in range(0, len(vectors), CACHED // 4)):
            score = np.matmul(vectors[rows], part, out=scores[rows, : part.shape[1]])
            np.maximum(most[rows], score.max(1), out=higher[rows])
            score -= higher[rows, None]
            np.exp(score, out=score)
        yield scores[:, : part.shape[1]], np.exp(most - higher), higher
        most = higher


def log_totals(far: np.ndarray, near: np.ndarray, target: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Logarithm of the sum over all words of a class, for each pair of a far and a near context vector."""
    return pair_log_totals(far, near, target, share, np.arange(len(far) * len(near))).reshape(len(far), len(near))


def pair_log_totals(far: np.ndarray, near: np.ndarray, target: np.ndarray, share: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The same for some pairs only, each given as the far vector's number times the count of near vectors plus the near one's; sorted."""
    x, y = np.divmod(pairs, len(near))
    count = np.bincount(x, minlength=len(far))
    # Far vectors with about as many partners are multiplied together with all near vectors that any of them needs.
    order, ends = np.argsort(-count, kind="stable"), np.cumsum(count)
    blocks, out = [], np.zeros(len(pairs), np.float32)
    for rows in np.split(order, range(MANY, len(far), MANY)):
        own = np.concatenate([np.arange(ends[i] - count[i], ends[i]) for i in rows])
        columns, column = np.unique(y[own], return_inverse=True)
        blocks.append((rows, columns, own, np.repeat(np.arange(len(rows)), count[rows]) * len(columns) + column, np.zeros((len(rows), len(columns)), np.float32)))
    parts = zip(range(0, len(target), CLASS_PART), _relative(far, target), _relative(near, target))
    for at, (a, shrink_a, most_a), (b, shrink_b, most_b) in parts:
        b *= share[at : at + CLASS_PART].astype(np.float32)
        for rows, columns, _, _, total in blocks:
            if at:
                total *= shrink_a[rows, None]
                total *= shrink_b[columns]
            total += a[rows] @ b[columns].T
    for _, _, own, cell, total in blocks:
        out[own] = total.ravel()[cell]
    return np.log(out, out=out) + most_a[x] + most_b[y]


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of numbers as one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _used(vectors: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that some numbers name, and their numbers among these."""
    used = np.bincount(number, minlength=len(vectors)) > 0
    return vectors[used], (np.cumsum(used) - 1)[number]


def _score_class(tokens: pa.Table, far_vectors: np.ndarray, near_vectors: np.ndarray) -> pa.Table:
    """Learn the words of one class and score its tokens: row, known, base, score, summed by row."""
    tokens = tokens.sort_by("row")  # the order in which tokens arrive must not matter
    texts, word, far, near = (np.frombuffer(b"".join(tokens[c].to_pylist()), kind) for c, kind in TOKENS.items())
    row, training = texts >> 1, (texts & 1).astype(bool)
    row = row + np.repeat(tokens["row"].to_numpy(), pc.binary_length(tokens["texts"]).to_numpy() // texts.itemsize)
    words = np.append(np.unique(word[training]), 0)  # the last one stands for all unknown words
    at = np.searchsorted(words[:-1], word)
    at = np.where(words[at] == word, at, len(words) - 1)
    count = np.bincount(at[training], minlength=len(words))
    share = (count + 1) / (count + 1).sum()
    target = learn_words(far_vectors, near_vectors, far[training], near[training], at[training], share)
    (a, far), (b, near) = _used(far_vectors, far), _used(near_vectors, near)
    pairs, pair = np.unique(far * len(b) + near, return_inverse=True)
    chance = np.log(share)[at] - pair_log_totals(a, b, target, share, pairs)[pair]
    for begin in range(0, len(at), BATCH):
        part = slice(begin, begin + BATCH)
        expected = a.take(far[part], 0)
        expected += b.take(near[part], 0)
        chance[part] += np.einsum("ij,ij->i", expected, target.take(at[part], 0))
    begins = np.append(True, row[1:] != row[:-1])
    rows, place = row[begins], np.cumsum(begins) - 1
    add = lambda x: pa.array(np.bincount(place, x, len(rows)))
    known = np.bincount(place, count[at] > 0, len(rows)).astype(np.int64)
    return pa.table([pa.array(rows), pa.array(known), add(np.log10(count + 1)[at]), add(chance / np.log(10))], ["row", "known", "base", "score"])


def score_texts(texts: DataFrame, id: str, text: str, training: Column) -> DataFrame:
    """Log-probabilities of every whole text under a model trained on the rows that ``training`` selects.

    Returns ``id``, training, n_tokens, n_known (tokens that the training texts
    hold), train_tokens, base_score (each token by its smoothed share of the training
    tokens) and score (the model's), both base 10. A token is a word or the end
    of a text; the case of A-Z does not count. A null text is empty, with its end as the one
    token. Every row gets a score, repeated rows too; without training rows all
    tokens are unknown. Other columns are ignored.
    """
    prepare(texts.sparkSession)
    kind = texts.schema[id].dataType.simpleString()
    rows = texts.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = count_words(rows.where("training")).checkpoint()
    dealt = counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toArrow()
    tokens, types = (int(sum(dealt[c].to_pylist())) for c in ("tokens", "words"))
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(VOCABULARY - 1)
    found = top.unionByName(counts.where(F.col("word") == int(END))).toArrow()
    word, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    own = np.unique(np.append(word, END))
    own_counts = np.zeros(len(own), np.int64)
    own_counts[np.searchsorted(own, word)] = n
    # Every word counts once more than it occurs, and all unknown words together once.
    class_counts = np.full(CLASSES, 1 / CLASSES)
    class_counts[dealt["class"].to_numpy()] += dealt["tokens"].to_numpy() + dealt["words"].to_numpy()
    np.subtract.at(class_counts, (word % np.uint64(CLASSES)).astype(np.int64), n + 1)
    share = np.concatenate([own_counts + 1, class_counts])
    share /= share.sum()
    model = train(rows.where("training"), new_model(own, share), share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far_score, near_score, total = model.table()
        end, next_row = int(model.classes(np.array([END]))[0]), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                token, first = _tokens(part.column("text"))
                classes = model.classes(token)
                far, near = _contexts(classes, first, end)
                chance = far_score[far, classes] + near_score[near, classes] - total[far, near]
                direct = classes < len(own)
                count = np.where(direct, own_counts[np.minimum(classes, len(own) - 1)], 0)
                place = np.repeat(np.arange(part.num_rows), np.diff(first))
                add = lambda x: pa.array(np.bincount(place, x, part.num_rows))
                row = np.arange(next_row, next_row + part.num_rows)
                next_row += part.num_rows
                texts = [
                    *(part.column(c) for c in ("id", "training")),
                    pa.array(row),
                    pa.array(np.diff(first)),
                    pa.array(np.bincount(place, count > 0, part.num_rows).astype(np.int64)),
                    add(np.log10(count + 1) - np.log10(tokens + types + 1)),
                    add(chance / np.log(10)),
                ]
                # The tokens of each class follow as a row of their own, with their texts' places after the first text.
                order = np.flatnonzero(~direct)
                order = order[np.argsort(classes[order].astype(np.int16), kind="stable")]
                number, begins = np.unique(classes[order], return_index=True)
                ends = np.append(begins, len(order))
                texts_trained = 2 * place + part.column("training").to_numpy(zero_copy_only=False)[place]
                lists = [x[order].astype(kind) for x, kind in zip((texts_trained, token.view(np.int64), far, near), TOKENS.values())]
                none = [pa.nulls(len(number), x.type) for x in texts]
                none[2] = pa.array(np.full(len(number), row[0]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.concat_arrays([x, y]) for x, y in zip(texts, none)),
                        pa.concat_arrays([pa.nulls(part.num_rows, pa.int32()), pa.array(number.astype(np.int32))]),
                        *(pa.concat_arrays([pa.nulls(part.num_rows, pa.binary()), _packed(x, ends)]) for x in lists),
                    ],
                    ["id", "training", "row", "n_tokens", "known", "base", "score", "class", *TOKENS],
                )

    schema = f"id {kind}, training boolean, row long, n_tokens long, known long, base double, score double, class int"
    lists = ", ".join(f"{c} binary" for c in TOKENS)
    path = scratch_location(texts.sparkSession, "scored")
    rows.mapInArrow(score, f"{schema}, {lists}").write.option("compression", "zstd").parquet(path)
    scored = texts.sparkSession.read.parquet(path)
    far_vectors, near_vectors = ((model.context * p).astype(np.float32) for p in model.position)
    rarer = scored.where("class IS NOT NULL").select("class", "row", *TOKENS).groupBy("class")
    added = rarer.applyInArrow(lambda table: _score_class(table, far_vectors, near_vectors), "row long, known long, base double, score double")
    sums = added.groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")])
    whole = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    return scored.where("class IS NULL").join(sums, "row", "left").select(
        F.col("id").alias(id),
        "training",
        "n_tokens",
        whole("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"),
        whole("score").alias("score"),
    )
