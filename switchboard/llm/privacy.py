"""Find personal data in texts, and the words that give away whose data it is.

Addresses, numbers and cards are found by their form. Each distinct one is an
entity to protect. How strongly a term reveals an entity is estimated from the
whole corpus: the pointwise mutual information of the two, as a share of what
the entity itself would tell. A term that hardly ever stands in a text without
the entity comes near 1, a term found everywhere near 0. Terms above one
threshold are generalised and those above a higher one removed, wherever they
stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from switchboard.llm.filters import key_filter, may_hold
from switchboard.llm.store import stored
from switchboard.llm.terms import terms_of
from switchboard.llm.words import text_blocks

#: In the order in which spans are listed; the last two are terms that reveal an entity.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
NEAR = 10  # terms on each side of an entity that are weighed as clues to it
LEAST_TEXTS = 3  # that must bring a term and an entity together, each between other neighbours
GENERALISE, REMOVE = 0.8, 0.9  # share of an entity's information that a term may give away

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_LOWER = {i: i + 32 for i in range(65, 91)}
_SPAN = pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_HIT = pa.struct([("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _luhn(digits: list[int]) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    return (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(place of the kind in ``KINDS``, start, end) of the personal data in a text, by kind and start.

    Matches of a kind are the leftmost ones that do not overlap; one that
    breaks the rules of its kind is dropped whole.
    """
    found, last = [], 0
    # an address is sought from its @: a long run of letters would else be read again from each of them
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((0, start, last))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = [int(d) for d in _DIGIT.findall(m.group())]
        if len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m.group())) <= 15:
            found.append((3, *m.span()))
    return found


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of the spans."""
    parts, at = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        if end > at:
            start = max(start, at)
            parts += text[at:start], " " * (end - start)
            at = end
    return "".join([*parts, text[at:]])


def _clues(texts: DataFrame) -> DataFrame:
    """Per text a row for each entity, for each term near any, and for each of both with the term's neighbours."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = personal_spans(text or "")
                if not spans:
                    continue
                words = list(_TERM.finditer(_blanked(text, spans).translate(_LOWER)))
                starts, terms = [m.start() for m in words], ["", *(m.group() for m in words), ""]
                seen = {}
                for kind, start, end in spans:
                    value = text[start:end].lower() if kind < 2 else "".join(_DIGIT.findall(text[start:end]))
                    entity, middle = f"{KINDS[kind]} {value}", bisect_left(starts, start)
                    seen.setdefault((entity, None), None)
                    for j in range(max(0, middle - NEAR), min(len(words), middle + NEAR)):
                        seen.setdefault((None, terms[j + 1]), None)
                        seen.setdefault((entity, terms[j + 1]), f"{terms[j]} {terms[j + 2]}")
                rows += [(entity, term, between) for (entity, term), between in seen.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)],
                                                 ["entity", "term", "between"])

    return texts.mapInArrow(gather, "entity string, term string, between string").select(
        F.when(F.col("entity").isNotNull(), F.xxhash64("entity")).alias("entity"), "term",
        F.xxhash64("between").alias("between"))


def _keyed(terms: DataFrame) -> DataFrame:
    """Adds the hash ``key`` by which the scan of all texts knows a term."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in text_blocks(batch.column(0)):
                keys = terms_of(data, offsets).hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(keys)), pa.array(keys)], ["term", "key"])

    return terms.mapInArrow(add, "term string, key long")


def _scanned(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The columns of ``docs`` but the last, the text; its personal data, and its terms that ``bits`` may hold."""
    names = [*docs.columns[:-1], "_base", "_hits"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, column = batch.columns[:-1], batch.columns[-1].fill_null("")
            for i, data, offsets in text_blocks(column):
                n = len(offsets) - 1
                texts = column.slice(i, n).to_pylist()
                spans, hits = [personal_spans(t) for t in texts], [[] for _ in texts]
                if bits.any():
                    w = terms_of(data, offsets)
                    at = np.flatnonzero(may_hold(bits, w.hashes))
                    text = np.searchsorted(w.first, at, side="right") - 1
                    before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # code points
                    start, end = (before[x[at]] - before[offsets[text]] for x in (w.starts, w.ends))
                    for t, *hit in zip(text.tolist(), w.hashes[at].view(np.int64).tolist(), start.tolist(), end.tolist()):
                        hits[t].append(hit)
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(i, n) for c in kept),
                    pa.array([[dict(zip(("rank", "start", "end"), s)) for s in own] for own in spans], pa.list_(_SPAN)),
                    pa.array([[dict(zip(("key", "start", "end"), h)) for h in own] for own in hits], pa.list_(_HIT))],
                    names)

    added = StructType.fromDDL("_base array<struct<rank: int, start: int, end: int>>, "
                               "_hits array<struct<key: long, start: int, end: int>>")
    return docs.mapInArrow(scan, StructType([*docs.schema[:-1], *added]))


def _share(n_term: Column, texts: int) -> Column:
    """Mutual information of term and entity as a share of the entity's own, from the texts with each and with both."""
    return 1 - F.ln(n_term / F.col("n_both")) / F.ln(F.lit(texts) / F.col("n_entity"))


def revealing_terms(texts: DataFrame, least: float = GENERALISE) -> DataFrame:
    """Terms that may reveal the share ``least`` of an entity: term, key, entity, and texts with both and with the entity.

    Copies of a passage are one piece of evidence: a term counts only if it
    stands between other neighbours in ``LEAST_TEXTS`` texts and in at least
    half of all that bring the two together. Terms found near too many other
    entities are left out before anyone counts them in all texts.
    """
    clues = stored(_clues(texts).groupBy("entity", "term", "between").agg(F.count("*").alias("texts")), "clues")
    both = clues.where("entity is not null and term is not null").groupBy("entity", "term").agg(
        F.sum("texts").alias("n_both"), F.count("*").alias("ways")).where(
        (F.col("ways") >= LEAST_TEXTS) & (2 * F.col("ways") >= F.col("n_both")))
    entities = clues.where("term is null").select("entity", F.col("texts").alias("n_entity"))
    near_any = clues.where("entity is null").select("term", F.col("texts").alias("n_near"))
    count = texts.count()
    pairs = stored(both.join(entities, "entity").join(near_any, "term").where(
        (F.col("n_entity") < count) & (_share(F.col("n_near"), count) >= least)).select(
        "term", "entity", "n_both", "n_entity"), "pairs")
    return pairs.join(_keyed(pairs.select("term").distinct()), "term")


def scan_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                       generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Add the personal data of every text to the columns ``keep`` of ``docs`` (all, if None), one row per input row.

    New columns replace old ones of the same name: ``base_spans`` (addresses,
    numbers and cards, by kind and start) and ``added_spans`` (terms that give
    away at least the share ``generalise`` or ``remove`` of some entity's
    information). A span has ``rank`` (place of its kind in ``KINDS``),
    ``start``, ``end`` (left out) and ``kind``, in code points. A null text has
    none. Repeated rows each get their own.
    """
    new = ["base_spans", "added_spans"]
    kept = [c for c in docs.columns if c not in new] if keep is None else keep
    terms = stored(revealing_terms(docs.select(text_col), generalise), "revealing")
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_kept"),
                       F.col(text_col).alias("_text"))
    found = stored(_scanned(rows, key_filter(terms.select("key"))), "scanned")
    everywhere = found.select("_row", F.explode("_hits").alias("hit")).select("_row", "hit.*").join(
        terms.select("key").distinct(), "key")
    counted = everywhere.select("_row", "key").distinct().groupBy("key").agg(F.count("*").alias("n_term"))
    strong = terms.join(counted, "key").groupBy("key").agg(
        F.max(_share(F.col("n_term"), found.count())).alias("share")).where(F.col("share") >= generalise)
    rank = F.when(F.col("share") >= remove, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    added = everywhere.join(strong, "key").groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end"))).alias("_added"))
    outside = F.filter("_added", lambda a: ~F.exists("_base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    names = F.array(*map(F.lit, KINDS))

    def named(spans):
        return F.transform(spans, lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"),
                                                     s["end"].alias("end"), names[s["rank"]].alias("kind")))

    none = F.array().cast("array<struct<rank: int, start: int, end: int>>")
    return found.join(added, "_row", "left").select(
        "_kept.*", named(F.col("_base")).alias("base_spans"), named(F.coalesce(outside, none)).alias("added_spans"))


@F.pandas_udf(StringType())
def sanitised(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without their spans: personal data by its kind in brackets, terms generalised or left out.

    A generalised number keeps its first digit and its length, a generalised word only that it is one.
    """
    def broader(term: str, kind: str) -> str:
        if kind == "removed":
            return ""
        if kind == "generalised":
            return term[0] + "0" * (len(term) - 1) if term.isdecimal() else "[word]"
        return f"[{kind}]"

    out = []
    for whole, own in zip(text, spans):
        parts, at = [], 0
        for s in sorted(() if own is None else own, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += whole[at:s["start"]], broader(whole[s["start"]:s["end"]], s["kind"])
            at = max(at, s["end"])
        out.append(None if whole is None else "".join([*parts, whole[at:]]))
    return pd.Series(out, dtype=object)
