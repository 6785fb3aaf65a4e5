"""Remove passages that stand more than once in a corpus, found again by automata of repeated phrases.

Passages are confirmed first: runs of windows of words that start more than
once. Each belongs to the first document that has it, and an Aho-Corasick
automaton of phrases is compiled for each such document and run over all
documents that share windows with it. Every hit is extended to the whole
stretch in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.filters import key_filter, may_hold, sifted
from switchboard.llm.store import stored
from switchboard.llm.words import Words, run_hashes, text_blocks, words_of

WINDOW = 35
ANCHOR = 16  # words of the phrase whose least hash marks a window
SHARED_BY = 1000  # documents that one copy of an automaton is run over, about
_BLOCK = 1 << 18
_U = np.uint64
_PLACE = _U((1 << 24) - 1)


def anchors(hashes: np.ndarray, window: int, phrase: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """For every window its phrase of least hash: place of the phrase, and hash. Equal windows agree on both."""
    n = len(hashes) - phrase + 1
    at = np.arange(n)
    own = run_hashes(hashes, at, at + phrase)[0]
    least = own & ~_PLACE | at.astype(_U) & _PLACE  # the order of places matters only among equal hashes
    span, width = 1, window - phrase + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    first = np.arange(len(least))
    place = first + ((least & _PLACE).astype(np.int64) - first) % (1 << 24)
    return place, own[place]


def _each(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        yield i, words.hashes[a:b]


def _recurring_anchors(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), _BLOCK):
                found = []
                for _, h in _each(words_of(data, offsets)):
                    if len(h) >= window:
                        place, value = anchors(h, window)
                        found.append(value[np.flatnonzero(np.diff(place, prepend=-1))])
                if found:
                    key, times = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times)], ["key", "times"])

    return texts.mapInArrow(run, "key long, times long").groupBy("key").agg(F.sum("times").alias("times")).where(
        "times > 1").select("key")


def _windows(texts: DataFrame, bits: np.ndarray, window: int) -> DataFrame:
    """Windows whose anchor recurs: hash, row and place of the first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for i, data, offsets in text_blocks(batch.column(1), _BLOCK):
                for k, h in _each(words_of(data, offsets)):
                    if len(h) < window:
                        continue
                    at = np.flatnonzero(may_hold(bits, anchors(h, window)[1]))
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(run_hashes(h, at, at + window)[0].view(np.int64)),
                             pa.array(np.full(len(at), rows[i + k])), pa.array(at.astype(np.int32))],
                            ["window", "row", "place"])

    return texts.mapInArrow(run, "window long, row long, place int")


def _stretches(places: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Word ranges covered by windows that start at the ordered ``places``."""
    cuts = np.flatnonzero(np.diff(places) > window) + 1
    return [(int(p[0]), int(p[-1]) + window) for p in np.split(places, cuts)] if len(places) else []


def _runs(places: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Word ranges of which every window is among the ordered ``places``."""
    cuts = np.flatnonzero(np.diff(places) > 1) + 1
    return [(int(p[0]), int(p[-1]) + window) for p in np.split(places, cuts)] if len(places) else []


class PassageFinder:
    """An automaton over the words of passages of one document.

    Its patterns are the passages cut into phrases so short that every window
    holds a whole one.
    """

    def __init__(self, words: np.ndarray, passages: list[tuple[int, int]], window: int):
        self.words, self.window, self.phrase = words, window, (window + 1) // 2
        symbols = (words >> _U(32)).tolist()
        found: dict[tuple, list] = {}
        for start, end in passages:
            for at in range(start, end - self.phrase + 1, self.phrase):
                found.setdefault(tuple(symbols[at:at + self.phrase]), []).append((at, start, end))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, value in found.items():
            self.automaton.add_word(key, value)
        self.automaton.make_automaton()

    def places(self, text: np.ndarray) -> np.ndarray:
        """Places in ``text`` where a window of any passage starts."""
        marks = np.zeros(len(text) + 1, dtype=np.int64)
        done: dict[tuple[int, int], int] = {}
        for last, hits in self.automaton.iter(tuple((text >> _U(32)).tolist())):
            here = last - self.phrase + 1
            for at, start, end in hits:
                if done.get((here - at, start), -1) >= here:
                    continue  # within a stretch already extended
                low, high = max(start, at - here), min(end, at - here + len(text))
                same = self.words[low:high] == text[low - at + here:high - at + here]
                off = np.flatnonzero(~same)
                k = np.searchsorted(off, at - low)
                left = low + off[k - 1] + 1 if k else low
                right = low + off[k] if k < len(off) else high
                done[here - at, start] = right - at + here - 1
                if right - left >= self.window:
                    marks[left - at + here] += 1
                    marks[right - at + here - self.window + 1] -= 1
        return np.flatnonzero(np.cumsum(marks)[:-1] > 0)


def _located(dealt: DataFrame, window: int) -> DataFrame:
    """Covered word ranges of each document; rows of an automaton stand together, its own document first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, finder = None, None
        for batch in batches:
            rows, spans = [], []
            for i in range(batch.num_rows):
                key, row, places, text = (batch.column(k)[i] for k in range(4))
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                words = words_of(data, np.array([0, len(data)])).hashes
                if places.is_valid:
                    at = np.unique(places.values.to_numpy().astype(np.int64))
                    owner, finder = key.as_py(), PassageFinder(words, _runs(at, window), window)
                    continue
                assert owner == key.as_py()
                rows.append(row.as_py())
                spans.append([x for s in _stretches(finder.places(words), window) for x in s])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, pa.list_(pa.int32()))],
                                             ["row", "spans"])

    return dealt.mapInArrow(run, "row long, spans array<int>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Take out every word covered by a window of words that also starts anywhere else in the corpus.

    Windows are judged on the texts as they come, those of the same text
    included. Returns, one row per input row, the id column, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces. A null
    text has no words; texts shorter than a window stay whole.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row"))
    bits = key_filter(_recurring_anchors(texts.select("text"), window))
    windows = stored(_windows(texts.select("row", "text"), bits, window), "windows")
    confirmed = windows.groupBy("window").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("first")).where("times > 1")
    confirmed = stored(confirmed.select("window", F.col("first.row").alias("owner"), F.col("first.place").alias("at")),
                       "confirmed")
    shares = stored(windows.join(confirmed, "window").select("owner", "row").distinct(), "shares")

    # an automaton that many documents share is compiled in several tasks
    copies = shares.groupBy("owner").agg(F.ceil(F.count("*") / SHARED_BY).cast("int").alias("copies"))
    owners = confirmed.groupBy("owner").agg(F.collect_set("at").alias("places")).join(copies, "owner").select(
        "owner", F.col("owner").alias("row"), "places", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    readers = shares.join(copies, "owner").select(
        "owner", "row", F.lit(None).cast("array<int>").alias("places"),
        (F.pmod(F.xxhash64("row"), F.col("copies")) + 1).cast("int").alias("copy"))
    involved = sifted(texts.select("row", "text"), shares.select(F.col("row").alias("key")), "row").dropDuplicates(
        ["row"])
    dealt = owners.union(readers).join(involved, "row").repartition("owner", "copy").sortWithinPartitions(
        "owner", "copy", F.col("places").isNull())
    found = stored(_located(dealt.select("owner", "row", "places", "text"), window), "found")
    spans = found.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in text_blocks(batch.column(1), _BLOCK):
                w = words_of(data, offsets)
                raw, total, removed, kept = data.tobytes(), [], [], []
                for k, (a, b) in enumerate(zip(w.first, w.first[1:])):
                    keep = np.ones(b - a, dtype=bool)
                    ranges = batch.column(2)[i + k]
                    for start, end in np.array(ranges.as_py() or [], dtype=np.int64).reshape(-1, 2):
                        keep[start:end] = False
                    parts = raw[offsets[k]:offsets[k + 1]].split()
                    total.append(b - a)
                    removed.append(int((~keep).sum()))
                    kept.append(b" ".join([p for p, yes in zip(parts, keep.tolist()) if yes] if removed[-1] else parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(total)), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    kind = texts.dtypes[0][1]
    return texts.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(
        cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
