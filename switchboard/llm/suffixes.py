"""Find long repeated passages with a sparse suffix array over the whole corpus.

Of all suffixes only those are kept that start at places selected by content,
so that both copies of a long passage keep the same ones. Sorted, a suffix
stands beside those that agree with it longest; neighbours that share their
first words are compared word by word and the match is followed to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.filters import sifted
from switchboard.llm.phrases import anchors
from switchboard.llm.store import stored
from switchboard.llm.words import run_hashes, text_blocks, words_of

LEAST_WORDS = 50
_BLOCK = 1 << 18


def _suffixes(texts: DataFrame, least: int) -> DataFrame:
    """Kept suffixes: hash of their first words, and of words after, before and on both sides of these; row and place."""
    phrase = least // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for i, data, offsets in text_blocks(batch.column(1), _BLOCK):
                w, found = words_of(data, offsets), []
                for k, (a, b) in enumerate(zip(w.first, w.first[1:])):
                    if b - a >= least:
                        h = w.hashes[a:b]
                        at = np.unique(anchors(h, least, phrase)[0])
                        after, before = np.minimum(at + 2 * phrase, len(h)), np.maximum(at - phrase, 0)
                        left, right = (at + before) // 2, (at + phrase + after) // 2
                        runs = [run_hashes(h, a, b)[0].view(np.int64) for a, b in (
                            (at, at + phrase), (at + phrase, after), (before, at), (left, right))]
                        found.append((*runs, np.full(len(at), rows[i + k]), at))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                     ["head", "after", "before", "around", "row", "place"])

    return texts.mapInArrow(run, "head long, after long, before long, around long, row long, place long")


def common_stretches(a: np.ndarray, b: np.ndarray, places: np.ndarray, others: np.ndarray,
                     least: int) -> set[tuple[int, int, int]]:
    """Start in ``a``, start in ``b`` and length of the longest matches around the given pairs of places."""
    found = set()
    for shift in np.unique(places - others):
        low, high = max(0, shift), min(len(a), len(b) + shift)
        off = np.concatenate([[low - 1], low + np.flatnonzero(a[low:high] != b[low - shift:high - shift]), [high]])
        at = np.searchsorted(off, places[places - others == shift], side="right")
        for start, end in {(int(off[k - 1]) + 1, int(off[min(k, len(off) - 1)])) for k in at}:
            if end - start >= least:
                found.add((start, int(start - shift), end - start))
    return found


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least`` words or more that stand in another place of the corpus as well.

    Returns a row for each document and stretch: the id column, ``start`` and
    ``end`` (words of the text, the end left out) and ``other_id``, the
    smallest id that it was matched with. Documents without such a passage have
    no row, nor have null texts. Rows alike in id and text count as one copy
    beside the others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row")).where(F.col("text").isNotNull())
    # the suffixes of one head, sorted by what follows, what precedes and what is around it: each is compared with the
    # one before it, so that the longest match to either side is among them
    near = [F.lag(F.struct("row", "place")).over(Window.partitionBy("head").orderBy(by, "row", "place"))
            for by in ("after", "before", "around")]
    neighbours = _suffixes(texts.select("row", "text"), least).select(
        "row", "place", F.array_distinct(F.array(*near)).alias("near")).where("near[0] is not null").select(
        "row", "place", F.explode(F.filter("near", lambda x: x.isNotNull())).alias("near")).select(
        "row", "place", F.col("near.row").alias("other"), F.col("near.place").alias("at"))
    pairs = stored(neighbours.groupBy("row", "other").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.col("at")).alias("ats")), "neighbours")
    involved = stored(sifted(texts, pairs.select(F.explode(F.array("row", "other")).alias("key")), "row")
                      .dropDuplicates(["row"]), "involved")
    both = pairs.join(involved, "row").join(involved.select(
        F.col("row").alias("other"), F.col("id").alias("other_id"), F.col("text").alias("other_text")), "other")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, theirs, starts, ends = [], [], [], []
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(batch.column(k)[i].as_buffer(), dtype=np.uint8) for k in (2, 3))
                a, b = (words_of(t, np.array([0, len(t)])).hashes for t in (x, y))
                places, others = (batch.column(k)[i].values.to_numpy().astype(np.int64) for k in (4, 5))
                for start, there, length in common_stretches(a, b, places, others, least):
                    mine += [i, i]
                    theirs += [0, 1]
                    starts += [start, there]
                    ends += [start + length, there + length]
            flip = np.array(theirs, dtype=bool)
            at = pa.array(np.array(mine, dtype=np.int64))
            one, two = batch.column(0).take(at), batch.column(1).take(at)
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(pa.array(flip), two, one), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pc.if_else(pa.array(flip), one, two)], ["id", "start", "end", "other_id"])

    kind = texts.dtypes[0][1]
    found = both.select("id", "other_id", "text", "other_text", "places", "ats").mapInArrow(
        match, f"id {kind}, start long, end long, other_id {kind}")
    return found.groupBy("id", "start", "end").agg(F.min("other_id").alias("other_id")).withColumnRenamed("id", id_col)
