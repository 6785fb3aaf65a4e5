"""Language identification with interpolated Kneser-Ney character models held in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from switchboard.llm.sampling import class_sample, held_out
from switchboard.session import small_batches

ORDER = 4
DISCOUNT = 0.75
TRAIN_DOCS = 400  # labelled documents per language that a model is fitted on, at most
UNDETERMINED = "und"
SURE_CHARS = 24  # characters after which further text makes the score no surer
LEAST_STRAY = 1.0  # nats a symbol above its language's median that are never rejected


@cache
def _folds() -> np.ndarray:
    """The symbol of each code point: a letter in lower case, and a space for all else."""
    table = np.full(0x110000, 32, dtype=np.uint64)
    for point in range(0x30000):
        c = chr(point)
        if c.isalpha():
            table[point] = ord(c.lower()[0])
    return table


def symbols(text: str) -> np.ndarray:
    """Letters in lower case, every run of other characters as one space, with a space at both ends."""
    s = _folds()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    keep = s != 32
    keep[1:] |= keep[:-1]
    keep[0] = True
    s = s[keep]
    return s if s[-1] == 32 else np.append(s, np.uint64(32))


def grams(s: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` symbols."""
    out = s[:len(s) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + s[i:len(s) - n + 1 + i]
    return out


class CharacterModels:
    """One interpolated Kneser-Ney model per language over a shared set of n-grams.

    For each order the n-grams seen in any language stand in one sorted array of
    hashes, with the log probability of their last symbol in every language; a
    second one holds what is left for shorter contexts after each context.
    """

    def __init__(self, texts: dict[str, list[np.ndarray]]):
        self.languages = sorted(texts)
        count = len(self.languages)
        # runs[n][language]: distinct n-grams with first symbol, context, shorter gram and count
        found = {n: [self._runs(texts[x], n) for x in self.languages] for n in range(1, ORDER + 1)}
        letters = max(2, len(np.unique(np.concatenate([r[0] for r in found[1]]))))
        self.floor = np.full(count, -np.log(letters + 1), dtype=np.float32)
        self.keys, self.logp, self.contexts, self.left = {}, {}, {}, {}
        lower_keys, lower = np.zeros(0, np.uint64), np.zeros((0, count))
        for n in range(1, ORDER + 1):
            keys, back = self._union(found[n], 0), self._union(found[n], 2)
            shorter = self._suffixes(found[n], keys)
            context = self._contexts(found[n], keys)
            p, left = np.zeros((len(keys), count)), np.ones((len(back), count))
            for k in range(count):
                gram, tail, head, times = found[n][k]
                if n < ORDER:  # in how many contexts, not how often
                    gram, times = np.unique(found[n + 1][k][1], return_counts=True)
                    heads = dict(zip(found[n][k][0].tolist(), head.tolist()))
                    head = np.array([heads.get(g, 0) for g in gram.tolist()], dtype=np.uint64)
                where = np.searchsorted(back, head)
                where = np.minimum(where, len(back) - 1)
                total = np.bincount(where, weights=times, minlength=len(back))
                kinds = np.bincount(where, minlength=len(back))
                seen = total > 0
                left[seen, k] = DISCOUNT * kinds[seen] / total[seen]
                at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
                ok = keys[at] == gram
                p[at[ok], k] = (times[ok] - DISCOUNT) / total[where[ok]]
            if n == 1:
                below = np.full((len(keys), count), 1 / (letters + 1))
            else:
                at = np.minimum(np.searchsorted(lower_keys, shorter), len(lower_keys) - 1)
                below = lower[at]
            lower_keys, lower = keys, p + left[np.searchsorted(back, context)] * below
            self.keys[n], self.logp[n] = keys, np.log(lower).astype(np.float32)
            self.contexts[n], self.left[n] = back, np.log(left).astype(np.float32)
        self.usual = np.zeros((count, 3))

    @staticmethod
    def _runs(texts: list[np.ndarray], n: int) -> tuple[np.ndarray, ...]:
        gram = np.concatenate([grams(s, n) for s in texts])
        tail = np.concatenate([grams(s[1:], n - 1) if n > 1 else np.zeros(len(s), np.uint64) for s in texts])
        head = np.concatenate([grams(s[:-1], n - 1) if n > 1 else np.zeros(len(s), np.uint64) for s in texts])
        gram, first, times = np.unique(gram, return_index=True, return_counts=True)
        return gram, tail[first], head[first], times

    @staticmethod
    def _union(found: list, part: int) -> np.ndarray:
        return np.unique(np.concatenate([f[part] for f in found]))

    @staticmethod
    def _suffixes(found: list, keys: np.ndarray, part: int = 1) -> np.ndarray:
        out = np.zeros(len(keys), dtype=np.uint64)
        for f in found:
            out[np.searchsorted(keys, f[0])] = f[part]
        return out

    @classmethod
    def _contexts(cls, found: list, keys: np.ndarray) -> np.ndarray:
        return cls._suffixes(found, keys, 2)

    def log_probabilities(self, s: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after the first in every language."""
        out = np.zeros((len(s) - 1, len(self.languages)), dtype=np.float32)
        at = np.arange(1, len(s))
        for n in range(ORDER, 0, -1):
            # symbols with fewer than n - 1 others before them wait for a shorter context
            now, at = (at[at >= n - 1], at[at < n - 1]) if n > 1 else (at, at[:0])
            if not len(now):
                continue
            gram = grams(s, n)[now - n + 1]
            where = np.minimum(np.searchsorted(self.keys[n], gram), len(self.keys[n]) - 1)
            hit = self.keys[n][where] == gram
            out[now[hit] - 1] += self.logp[n][where[hit]]
            now = now[~hit]
            if n > 1 and len(now):
                head = grams(s, n - 1)[now - n + 1]
                where = np.minimum(np.searchsorted(self.contexts[n], head), len(self.contexts[n]) - 1)
                known = self.contexts[n][where] == head
                out[now[known] - 1] += self.left[n][where[known]]
            elif len(now):
                out[now - 1] += self.left[1][0] + self.floor
            at = np.concatenate([at, now]) if n > 1 else at
        return out

    def entropies(self, s: np.ndarray) -> np.ndarray:
        """Mean negative log probability of a symbol in every language."""
        total, step = np.zeros(len(self.languages)), 1 << 16
        for i in range(0, len(s) - 1, step):  # long texts in parts that overlap by one context
            start = max(0, i - ORDER + 2)
            total -= self.log_probabilities(s[start:i + step + 1])[i - start:].sum(axis=0, dtype=np.float64)
        return total / (len(s) - 1)

    def calibrate(self, texts: dict[str, list[np.ndarray]]) -> None:
        """Learn from other texts of each language how far cross-entropy strays."""
        for k, x in enumerate(self.languages):
            seen = np.array([(self.entropies(s)[k], len(s)) for s in texts[x]])
            middle = np.median(seen[:, 0])
            far = np.abs(seen[:, 0] - middle)
            self.usual[k] = middle, far.max(), (far * np.sqrt(seen[:, 1])).max()

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, score, cross-entropy and whether the text is like none of the languages."""
        s = symbols(text or "")
        if not self.languages or len(s) < 3:
            return UNDETERMINED, 0.0, None, True
        h = self.entropies(s)
        k = int(np.argmin(h))
        odds = np.exp((h[k] - h) * min(len(s), SURE_CHARS))
        middle, far, by_length = self.usual[k]
        return self.languages[k], float(1 / odds.sum()), float(h[k]), bool(
            h[k] > middle + max(LEAST_STRAY, 1.5 * far, 1.5 * by_length / np.sqrt(len(s))))


def train_models(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 most: int = TRAIN_DOCS) -> CharacterModels:
    """Fit and calibrate models on at most about ``most`` labelled, not held-out documents per language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(id_col))
    sample = class_sample(labelled, lang_col, id_col, most).select(lang_col, F.col(id_col).cast("string"), text_col)
    fit, check = {}, {}
    for i, (lang, _, text) in enumerate(sorted(map(tuple, sample.collect()), key=lambda r: (r[0], r[1] or "", r[2]))):
        s = symbols(text)
        if len(s) >= ORDER + 1:
            (check if i % 4 == 0 else fit).setdefault(lang, []).append(s)
    for lang in check.keys() - fit.keys():
        fit[lang] = check[lang]
    models = CharacterModels(fit) if fit else CharacterModels({UNDETERMINED: [symbols("a a a")]})
    if fit:
        models.calibrate({x: check.get(x, fit[x]) for x in fit})
    else:
        models.languages = []
    return models


def identify_language(docs: DataFrame, models: CharacterModels, text_col: str = "text",
                      prefix: str = "") -> DataFrame:
    """Add the language of every text to all columns of ``docs``.

    New columns, their names led by ``prefix``, replace old ones of the same
    name: ``lang_pred`` (the language of the lowest cross-entropy per
    character; "und" where the text is null or has no letter), ``score`` (0 to
    1: how clearly it leads), ``entropy`` and ``rejected`` (true for "und" and
    for texts further from their language than 1.5 times any calibration text).
    """
    small_batches(docs.sparkSession)
    names = [f"{prefix}{n}" for n in ("lang_pred", "score", "entropy", "rejected")]
    docs = docs.drop(*names)
    columns = docs.columns
    at = columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                rows = [models.predict(t) for t in part.column(at).to_pylist()]
                new = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*columns, *names])

    kinds = (StringType(), DoubleType(), DoubleType(), BooleanType())
    return docs.mapInArrow(predict, StructType(docs.schema.fields + [StructField(*x) for x in zip(names, kinds)]))
