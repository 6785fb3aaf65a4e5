"""Ranked search by words: the k best documents of each query, found by reading postings in order of impact.

Spark counts the corpus and packs the postings of the sought terms in blocks of
documents. In each block the postings of a term stand by falling impact and
are read a stretch at a time, for all terms of a query alike (the algorithm
known as NRA). What has been read of a document bounds its score from below,
the next unread impacts of its other terms bound it from above. Reading ends
when no document that can still reach the k best has an open score, so
membership, ties and scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.filters import key_filter, may_hold
from switchboard.llm.store import stored
from switchboard.llm.terms import terms_of
from switchboard.llm.words import text_blocks

BLOCK_DOCS, BLOCK_POSTINGS = 1 << 14, 1 << 20  # a block of documents ends at either
BLOCK_ITEMS = 1024
STRETCH = 64  # postings of a term read at once at first; then twice as many each time
SATURATION, FLAT = 12, 75  # of a document's length, and the part in hundredths that is the same for all lengths


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int,
                   floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ids`` and scores of the k best documents, ties to the smaller id, among those that reach ``floor``.

    Each list holds documents (places in ``ids``) and their impacts, falling.
    """
    live = np.arange(len(ids))
    place = np.arange(len(ids))  # of a document among the live ones
    lower, seen = np.zeros(len(ids), np.int64), np.zeros((len(lists), len(ids)), dtype=bool)
    at, stretch = 0, STRETCH
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for j, (docs, impacts) in enumerate(lists):
            now = place[docs[at:at + stretch]]
            known = now >= 0
            now = now[known]
            lower[now] += impacts[at:at + stretch][known]
            seen[j, now] = True
            if at + stretch < len(docs):
                ahead[j] = impacts[at + stretch]
        at, stretch = at + stretch, stretch * 2
        upper = lower + ahead.sum() - ahead @ seen
        if len(lower) >= k:
            floor = max(floor, int(np.partition(lower, len(lower) - k)[len(lower) - k]))
        stay = upper >= floor
        live, lower, upper, seen = live[stay], lower[stay], upper[stay], seen[:, stay]
        if (upper == lower).all():
            order = np.lexsort((ids[live], -lower))[:k]
            return live[order], lower[order]
        place = np.full(len(ids), -1)
        place[live] = np.arange(len(live))


def counted(term: np.ndarray, text: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Distinct pairs of term and text, and how often each stands there; texts come in rising order."""
    order = np.argsort(term, kind="stable")
    term, text = term[order], text[order]
    first = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(text) != 0))[:len(term)])
    return (term[first], text[first]), np.diff(np.append(first, len(term)))


def _indexed(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Blocks of documents: their ids and lengths, and the postings of terms that ``bits`` may hold, by term."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found, count = [], [], [], 0

        def block() -> pa.RecordBatch:
            term, doc, times = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(term, kind="stable")
            terms, n = np.unique(term, return_counts=True)
            size = np.concatenate(sizes)
            numbers = (np.concatenate(ids), size, doc[order].astype(np.int32), times[order].astype(np.int64))
            return pa.RecordBatch.from_arrays([
                pa.array([int((size > 0).sum())]), pa.array([int(size.sum())]), pa.array([terms]),
                pa.array([n.astype(np.int64)]), *(pa.array([x.tobytes()], pa.binary()) for x in numbers)],
                ["n_docs", "n_terms", "terms", "n", "ids", "sizes", "docs", "times"])

        for batch in batches:
            for i, data, offsets in text_blocks(batch.column(1)):
                w = terms_of(data, offsets)
                hit = np.flatnonzero(may_hold(bits, w.hashes))
                before = sum(map(len, ids))
                doc = np.searchsorted(w.first, hit, side="right") - 1 + before
                pairs, times = counted(w.hashes[hit].view(np.int64), doc)
                ids.append(batch.column(0).slice(i, len(offsets) - 1).to_numpy())
                sizes.append(np.diff(w.first).astype(np.int64))
                found.append((*pairs, times))
                count += len(times)
                if before + len(ids[-1]) >= BLOCK_DOCS or count >= BLOCK_POSTINGS:
                    yield block()
                    ids, sizes, found, count = [], [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(index, "n_docs long, n_terms long, terms array<long>, n array<long>, "
                                  "ids binary, sizes binary, docs binary, times binary")


def _terms(items: DataFrame) -> DataFrame:
    """Per query and term how often the query has it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in text_blocks(batch.column(1)):
                w = terms_of(data, offsets)
                item = np.repeat(np.arange(len(offsets) - 1), np.diff(w.first))
                (term, item), times = counted(w.hashes.view(np.int64), item)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i).take(pa.array(item)), pa.array(term), pa.array(times)],
                    ["item", "term", "times"])

    return items.mapInArrow(split, "item long, term long, times long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for the text of every row of ``items``, by the terms they share.

    A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for N
    documents with terms, df of them with this one. It counts, for each time
    the query has the term, times ``1e9 * tf // (1000 * tf + 12 * m)``, where m
    is ``100 - 25 + 25 * length * N // all lengths``; all whole numbers.

    Returns the item column, ``rank`` from 1, the id column and ``score``, only
    scores above 0; ties go to the smaller id. Null texts have no terms. Rows
    of ``items`` that repeat an id and a text count once; another text under
    the same id is a query of its own. Document ids must be whole numbers and
    not null; rows that repeat one are ranked each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    asked = stored(asked.withColumn("item", F.monotonically_increasing_id()), "items")
    blocks_of_items = max(1, -(-asked.count() // BLOCK_ITEMS))
    terms = stored(_terms(asked.select("item", "text")), "terms")
    index = stored(_indexed(texts, key_filter(terms.select(F.col("term").alias("key")))), "index")
    n, length = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    df = index.select(F.explode(F.arrays_zip("terms", "n")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(
        F.sum("t.n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2.0 * F.col("df") + 1))).cast("long")
    queries = terms.join(df, "term").withColumn("weight", weight * F.col("times")).where("weight > 0").groupBy(
        "item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    blocks = queries.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks_of_items)).alias("items_no")).agg(
        F.collect_list(F.struct("item", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")))
        .alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, doc, times = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind in
                                          enumerate((np.int64, np.int64, np.int32, np.int64)))
                listed = batch.column(4)[row].values.to_numpy()
                ends = np.cumsum(batch.column(5)[row].values.to_numpy())
                m = FLAT + (100 - FLAT) * sizes * n // max(1, length)
                impact = 1_000_000_000 * times // (1000 * times + SATURATION * m[doc])
                ordered = {}
                for query in batch.column(6)[row]:
                    item, lists = query["item"].as_py(), []
                    own, weights = (query[c].values.to_numpy() for c in ("terms", "weights"))
                    at = np.minimum(np.searchsorted(listed, own), max(0, len(listed) - 1))
                    for j in np.flatnonzero(listed[at] == own) if len(listed) else ():
                        t = at[j]
                        if t not in ordered:
                            a = ends[t - 1] if t else 0
                            by_impact = a + np.argsort(-impact[a:ends[t]], kind="stable")
                            ordered[t] = doc[by_impact], impact[by_impact]
                        lists.append((ordered[t][0], ordered[t][1] * weights[j]))
                    if lists:
                        have = best.get(item, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                        place, score = best_documents(lists, ids, k, int(have[1][-1]) if len(have[1]) == k else 1)
                        found, score = np.concatenate([have[0], ids[place]]), np.concatenate([have[1], score])
                        order = np.lexsort((found, -score))[:k]
                        best[item] = found[order], score[order]
        if best:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(list(best), [len(b[0]) for b in best.values()])),
                *(pa.array(np.concatenate(x)) for x in zip(*best.values()))], ["item", "id", "score"])

    # queries go to every part of the index, so that no block of them gathers the whole index in one task
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    pairs = spread.withColumn("items_no", F.explode(F.expr(f"sequence(0L, {blocks_of_items - 1}L)"))).repartition(
        parts, "part", "items_no").join(
        blocks.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))), ["part", "items_no"]).select(
        "ids", "sizes", "docs", "times", "terms", "n", "queries")
    found = pairs.mapInArrow(search, "item long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).join(asked.select("item", "item_id"), "item").select(
        F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
