"""Toxicity scores from a convolutional text classifier over hashed word embeddings.

All labelled documents teach it. Spark counts their words, then every block of
documents moves the weights from the same start, and the moves are averaged;
last, the logits of all of them are counted to place the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.filters import sifted
from switchboard.llm.sampling import held_out
from switchboard.llm.store import discard, stored
from switchboard.llm.words import text_blocks, words_of

BUCKETS = 1 << 18
PREFIXES = (4, 5)  # bytes; endings vary more than stems
WIDTHS = (1, 2, 3)  # words a filter looks at
FILTERS = 6  # of each width
DEPTH = 6  # numbers in an embedding
STEPS = 8
BLOCK = 1 << 18  # bytes of text scored at once, or one text
TAUGHT = 1 << 21  # bytes of text that move the weights together, or one text
FAR, FINE = 50, 256  # logits are counted up to FAR from 0, in steps of 1 / FINE


class ToxicityModel:
    """Embeddings, filters of several widths, their maxima over a text, and a threshold for each language.

    The language whose threshold holds is guessed from the words of the text.
    """

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = rng.normal(0, 0.01, (BUCKETS, DEPTH)).astype(np.float32)
        self.filters = [rng.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
        self.bias = 0.0
        self.tongue = np.zeros((BUCKETS, max(1, len(languages))), dtype=np.float32)
        self.threshold = np.zeros(max(1, len(languages)))

    @staticmethod
    def buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of each word (whole and by its prefixes), and the first word of each text."""
        w = words_of(data, offsets, lower=True, letters=True, prefixes=PREFIXES)
        salted = [h + np.uint64(i) for i, h in enumerate((w.hashes, *w.prefixes))]
        return np.stack([(h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46) for h in salted]).astype(np.int32), w.first

    def embedded(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of all words with empty places after each text, so that no filter spans two texts."""
        gap = max(WIDTHS)
        counts = np.diff(first)
        place = np.arange(rows.shape[1]) + gap * np.repeat(np.arange(len(counts)), counts)
        x = np.zeros((rows.shape[1] + gap * len(counts) + gap, DEPTH), dtype=np.float32)
        x[place] = sum(self.embedding[r] for r in rows)
        return x, first[:-1] + gap * np.arange(len(counts))

    def maps(self, x: np.ndarray) -> np.ndarray:
        """Output of every filter at every place."""
        n = len(x) - max(WIDTHS) + 1
        return np.hstack([sum(x[j:j + n] @ f[j] for j in range(len(f))) for f in self.filters])

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        x, starts = self.embedded(rows, first)
        return np.maximum(np.maximum.reduceat(self.maps(x), starts, axis=0), 0) @ self.out + self.bias

    def spoken(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language guessed for each text, by number."""
        total = np.zeros((rows.shape[1] + 1, self.tongue.shape[1]))
        np.cumsum(self.tongue[rows[0]], axis=0, out=total[1:], dtype=np.float64)
        return np.argmax(total[first[1:]] - total[first[:-1]], axis=1)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """From 0 to 1 for each text; 0.5 is the threshold of its language."""
        rows, first = self.buckets(data, offsets)
        return 1 / (1 + np.exp(np.clip(self.threshold[self.spoken(rows, first)] - self.logits(rows, first), -30, 30)))

    def start(self, words: np.ndarray, seen: np.ndarray, docs: np.ndarray) -> None:
        """Embeddings start from the odds of their bucket.

        ``words`` counts the words of each bucket by language, ``seen`` the
        documents of each bucket by label, and ``docs`` all documents by label.
        """
        self.tongue = np.log((words + 0.1) / (words.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32)
        no, yes = seen.T
        odds = np.log((yes + 0.5) / (docs[1] + 1) * (docs[0] + 1) / (no + 0.5))
        self.embedding[:, 0] = np.where(yes + no > 0, odds, 0) / 4
        for own, f in enumerate(self.filters):
            f[0, 0, 0] = 1
            self.out[own * FILTERS] = 0.5

    def weights(self) -> np.ndarray:
        """All weights that descend, in rows of ``DEPTH``: the embeddings, then the filters and the rest."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.out, [self.bias]])
        return np.vstack([self.embedding, np.pad(rest, (0, -len(rest) % DEPTH)).reshape(-1, DEPTH)])

    def load(self, weights: np.ndarray) -> None:
        """Take over what :meth:`weights` returned."""
        self.embedding = weights[:BUCKETS].astype(np.float32)
        rest, at = weights[BUCKETS:].ravel(), 0
        for i, f in enumerate(self.filters):
            self.filters[i] = rest[at:at + f.size].reshape(f.shape).astype(np.float32)
            at += f.size
        self.out, self.bias = rest[at:at + len(self.out)].copy(), float(rest[at + len(self.out)])

    def moved(self, rows: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """How far these texts move each weight."""
        own = deepcopy(self)
        own._descend(rows, first, toxic)
        return own.weights() - self.weights()

    def _descend(self, rows: np.ndarray, first: np.ndarray, toxic: np.ndarray, rate: float = 0.05) -> None:
        """Steps of gradient descent, each rate divided by the root of the squared gradients so far."""
        squares = {k: 1e-6 for k in ("out", "bias", *range(len(WIDTHS)))}
        past = np.full(BUCKETS, 1e-6, dtype=np.float32)
        weight = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (toxic == 0).sum()))
        ends = first[1:] + max(WIDTHS) * np.arange(1, len(first))
        for _ in range(STEPS):
            x, starts = self.embedded(rows, first)
            maps = self.maps(x)
            top = np.stack([a + np.argmax(maps[a:b], axis=0) for a, b in zip(starts, ends)])
            pooled = np.maximum(np.take_along_axis(maps, top, axis=0), 0)
            error = (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30))) - toxic) * weight
            back = error[:, None] * self.out * (pooled > 0)
            dx = np.zeros_like(x)
            changes = {"out": error @ pooled, "bias": error.sum()}
            for i, f in enumerate(self.filters):
                at, g = top[:, i * FILTERS:(i + 1) * FILTERS], back[:, i * FILTERS:(i + 1) * FILTERS]
                changes[i] = np.stack([np.einsum("nfd,nf->df", x[at + j], g) for j in range(len(f))])
                for j in range(len(f)):
                    np.add.at(dx, at + j, g[:, :, None] * f[j].T)
            for k, g in changes.items():
                squares[k] = squares[k] + g * g
                step = rate * g / np.sqrt(squares[k])
                if isinstance(k, int):
                    self.filters[k] -= step.astype(np.float32)
                else:
                    setattr(self, k, getattr(self, k) - step)
            gap = max(WIDTHS) * np.repeat(np.arange(len(first) - 1), np.diff(first))
            moved = dx[np.arange(rows.shape[1]) + gap]
            hit = np.flatnonzero(np.abs(moved).sum(axis=1))
            for r in rows:
                np.add.at(past, r[hit], (moved[hit] ** 2).sum(axis=1))
                np.add.at(self.embedding, r[hit], -rate * moved[hit] / np.sqrt(past[r[hit]])[:, None])

    def calibrate(self, counts: np.ndarray) -> None:
        """Per language the logit that parts the labels best, in the middle of the gap there.

        ``counts`` has the documents by language, label and step of the logit.
        """
        def best(no: np.ndarray, yes: np.ndarray) -> float:
            right = np.concatenate([[0], np.cumsum(no)]) / max(1, no.sum()) \
                + (yes.sum() - np.concatenate([[0], np.cumsum(yes)])) / max(1, yes.sum())
            cut = np.flatnonzero(right == right.max())
            return (cut[0] + cut[-1]) / 2 / FINE - FAR

        whole = best(*counts.sum(axis=0))
        for k, own in enumerate(counts):
            self.threshold[k] = best(*own) if own.sum(axis=1).min() >= 10 else whole


def _summed(known: DataFrame, part, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all texts of the tables that ``part(data, offsets, labels, langs)`` returns, of the same shape each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            label, lang = batch.column(1).to_numpy(), np.array(batch.column(2).to_pylist(), dtype=object)
            for i, data, offsets in text_blocks(batch.column(0), TAUGHT):
                end = i + len(offsets) - 1
                total += part(data, offsets, label[i:end], lang[i:end])
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c) for c in total[at].T)], ["at", *names])

    names = [f"v{i}" for i in range(shape[1])]
    rows = known.mapInArrow(add, ", ".join(["at long", *(f"{n} double" for n in names)])).groupBy("at").agg(
        *(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros(shape)
    out[rows.column(0).to_numpy()] = np.stack([rows.column(n).to_numpy() for n in names], axis=1)
    return out


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", lang_col: str = "lang") -> ToxicityModel:
    """Fit a classifier on all labelled documents that are not held out.

    Rows of ``labels`` with a null id or label are left out. Without texts of
    both labels the model scores every text alike, below 0.5.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(
        F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")).distinct()
    texts = docs.where(F.col(text_col).isNotNull() & ~held_out(id_col)).select(
        F.xxhash64(F.col(id_col).cast(marks.schema["label_id"].dataType)).alias("key"), F.col(id_col).alias("id"),
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    likely = sifted(texts, marks.select(F.xxhash64("label_id").alias("key")), "key")
    # labels grow with the documents, so they are never sent whole to every task
    labelled = stored(likely.join(marks.hint("merge"), F.col("id") == F.col("label_id")).select(
        "text", "label", "lang", "key").sortWithinPartitions("key", "text", "label"), "labelled")
    known = labelled.select("text", "label", "lang")
    model = ToxicityModel(sorted(r[0] for r in known.where("lang is not null").select("lang").distinct().collect()))
    number = {x: k for k, x in enumerate(model.languages)}
    tongues = len(model.threshold)

    def counted(data, offsets, label, lang) -> np.ndarray:
        """Documents of each bucket by label and words by language; in a last row all documents by label."""
        rows, first = model.buckets(data, offsets)
        doc = np.repeat(np.arange(len(label)), np.diff(first))
        spoken = np.array([number.get(x, -1) for x in lang])[doc]
        out = np.zeros((BUCKETS + 1, 2 + tongues))
        for r in rows:
            pairs = np.unique(r.astype(np.int64) * len(label) + doc)
            for k in (0, 1):
                out[:-1, k] += np.bincount(pairs[label[pairs % len(label)] == k] // len(label), minlength=BUCKETS)
        for k in range(tongues):
            out[:-1, 2 + k] = np.bincount(rows[0][spoken == k], minlength=BUCKETS)
        out[-1, :2] = np.bincount(label, minlength=2)
        return out

    def moves(data, offsets, label, lang) -> np.ndarray:
        """How far each weight moves, and whether it does; a block of one label shows no border."""
        if len(np.unique(label)) < 2:
            return np.zeros((1, DEPTH + 1))
        step = model.moved(*model.buckets(data, offsets), label)
        return np.hstack([step, step.any(axis=1, keepdims=True)])

    def placed(data, offsets, label, lang) -> np.ndarray:
        """Documents by language and label, by steps of the logit."""
        rows, first = model.buckets(data, offsets)
        step = np.clip((model.logits(rows, first) + FAR) * FINE, 0, 2 * FAR * FINE - 1).astype(np.int64)
        out = np.zeros((2 * FAR * FINE, 2 * tongues))
        np.add.at(out, (step, 2 * model.spoken(rows, first) + label), 1)
        return out

    counts = _summed(known, counted, (BUCKETS + 1, 2 + tongues))
    if counts[-1, :2].all():
        model.start(counts[:-1, 2:], counts[:-1, :2], counts[-1, :2])
        weights = model.weights()
        steps = _summed(known, moves, (len(weights), DEPTH + 1))
        model.load(weights + steps[:, :-1] / np.maximum(1, steps[:, -1:]))
        model.calibrate(_summed(known, placed, (2 * FAR * FINE, 2 * tongues)).T.reshape(tongues, 2, -1))
    else:
        model.threshold += 1.0
        model.out *= 0
    discard(labelled)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row; a null text is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in text_blocks(batch.column(1), BLOCK):
                found = model.score(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(found)), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                    ["id", "score", "predicted"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
