"""Near-duplicate groups by an exact Jaccard join of word n-gram sets under several global token orders.

Two sets that are alike enough share a token among the first few of each, in
whatever order all tokens are ranked. One order finds candidates: frequent
tokens stand last in it, so they hardly ever bring sets together. Texts
of candidates are brought together, and their sets must share first tokens in the
further orders too before they are compared in full. Links are first sought along chains through each token's sets; what is
then in one group needs no further comparison, so a large group of copies
costs about its size. A short bitmap of each set tells how much two sets differ
at least: it leads sets outside a group to their likeliest partner in it, and
then leaves few pairs across groups to be listed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.components import components
from switchboard.llm.filters import sifted
from switchboard.llm.store import discard, stored
from switchboard.llm.words import mixed, text_blocks, words_of
from switchboard.session import small_batches

WORDS, PERCENT = 5, 75
FURTHER_ORDERS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
FREQUENT = 1 << 16  # frequent tokens that get a rank of their own, which bounds what tasks are sent
COUNTED = 3  # times a token stands in one block of texts before it is counted as perhaps frequent
CHAINED = 12  # first tokens of a set, among those it shares, through which links are sought along chains
ORDERS = 3  # drawn orders of the chains; tokens of one order mostly bring the same neighbours together
CROWDED = 32  # sets of a token from which on they are led to their likeliest partners before all are compared
BITS = 512  # of a set's bitmap, a multiple of 64
COUNTED_TEXT = 1 << 22  # bytes of text in such a block, or one text
COMPARED = 256  # pairs of texts whose sets are in memory together
_BLOCK = 1 << 18
_U = np.uint64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, or of all its words if they are fewer."""
    w = words_of(data, offsets, lower=True)
    for a, b in zip(w.first, w.first[1:]):
        k = min(words, b - a)
        n = b - a - k + 1 if k else 0
        s = w.hashes[a:a + n].copy()
        for j in range(1, k):
            s = s * _U(0x9E3779B97F4A7C15) + w.hashes[a + j:a + j + n]
        yield np.unique(mixed(s + _U(k)))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sets of all ``texts``, whose words are hashed in small blocks to spare memory."""
    return [s for _, data, offsets in text_blocks(texts, _BLOCK) for s in shingle_sets(data, offsets, words)]


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """First tokens of a set of ``n`` among which one is shared with any set alike enough."""
    return n - -(-percent * n // 100) + 1


def common(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two arrays share, each array without repeats."""
    merged = np.sort(np.concatenate([x, y]))
    return int((merged[1:] == merged[:-1]).sum())


def first_places(tokens: np.ndarray, order: int, percent: int = PERCENT) -> np.ndarray:
    """Where the first tokens of a set stand in a further order, rising; 32 bits tell nearly all places apart."""
    p = prefix_length(len(tokens), percent) if len(tokens) else 0
    places = (mixed(tokens ^ _U(order)) >> _U(32)).astype(np.uint32)
    return np.sort(np.partition(places, p - 1)[:p]) if p else places


def may_be_alike(x: np.ndarray, y: np.ndarray, total: int, percent: int = PERCENT) -> bool:
    """False only if two sets of ``total`` tokens together, with these first places, are surely not alike enough.

    They must share a first token. Up to where the shorter stretch ends, both
    sets are known whole, and may not differ in more tokens than alike sets do
    altogether. Places that fall together only make sets look more alike.
    """
    if not len(x) or not len(y) or not common(x, y):
        return False
    end = min(x[-1], y[-1])
    x, y = x[:np.searchsorted(x, end)], y[:np.searchsorted(y, end)]
    return (100 + percent) * (len(x) + len(y) - 2 * common(x, y)) <= (100 - percent) * total


def bitmap(tokens: np.ndarray, bits: int = BITS) -> bytes:
    """Whether an odd number of tokens falls to each of ``bits`` places.

    Two sets differ in at least as many tokens as their bitmaps do in bits.
    """
    return np.packbits(np.bincount((tokens % _U(bits)).astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def wide_bitmap(tokens: np.ndarray) -> bytes:
    """A bitmap of two to four bits for each token, a power of two in all, which tells long sets apart as well."""
    return bitmap(tokens, max(BITS, 1 << (2 * len(tokens)).bit_length()))


def bits_apart(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two wide bitmaps differ, the longer one folded to the length of the other."""
    x, y = sorted((x, y), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum(dtype=np.int64))


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Per text its hash and its set's size, key and bitmaps; besides, tokens that stand several times in a block of texts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, offsets in text_blocks(batch.column(2), COUNTED_TEXT):
                n = len(offsets) - 1
                sets = _sets(batch.column(2).slice(i, n), words)
                keys = np.array([s.sum(dtype=_U) ^ _U(len(s)) for s in sets], dtype=_U).view(np.int64)
                token, times = np.unique(np.concatenate(sets), return_counts=True)
                token, times = token[times >= COUNTED].view(np.int64), times[times >= COUNTED]
                (ids, texts), m = (batch.column(k).slice(i, n) for k in (0, 1)), len(token)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([ids, pa.nulls(m, ids.type)]),
                    pa.concat_arrays([texts, pa.nulls(m, texts.type)]),
                    pa.array(np.concatenate([[len(s) for s in sets], times]).astype(np.int64)),
                    pa.array(np.concatenate([keys, token])),
                    *(pa.array([f(s) for s in sets] + [None] * m, pa.binary()) for f in (bitmap, wide_bitmap)),
                    pa.array([False] * n + [True] * m)], ["id", "text_hash", "n", "key", "bits", "wide", "is_token"])

    kind = docs.dtypes[0][1]
    return docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, f"id {kind}, text_hash long, n long, key long, bits binary, wide binary, is_token boolean")


def _prefixes(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, times: np.ndarray) -> DataFrame:
    """First tokens of every set in the main order: rare ones first, then by hash."""
    rank = np.concatenate([np.log2(times).astype(np.uint64), [0]]).astype(_U) << _U(58)
    known = np.concatenate([frequent, [_U(2**64 - 1)]])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), _BLOCK):
                tokens, keys, sizes, places = [], [], [], []
                for s in shingle_sets(data, offsets, words):
                    if len(s):
                        at = np.searchsorted(known, s)
                        order = np.where(known[at] == s, rank[at], 0) | (s >> _U(6))
                        p = prefix_length(len(s), percent)
                        tokens.append(np.sort(np.partition(order, p - 1)[:p]))
                        keys.append(np.full(p, s.sum(dtype=_U) ^ _U(len(s)), dtype=_U))
                        sizes.append(np.full(p, len(s)))
                        places.append(np.arange(p))
                if tokens:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x).view(np.int64)) for x in (tokens, keys)]
                        + [pa.array(np.concatenate(x).astype(np.int32)) for x in (sizes, places)],
                        ["token", "key", "n", "place"])

    return docs.mapInArrow(first, "token long, key long, n int, place int")


def _links(pairs: DataFrame, described: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys that are alike enough.

    Wide bitmaps rule out most of the others. Texts are shorter than their sets, so
    they travel, one of each set, and sets are built where pairs meet. A filter of
    fixed size spares most other texts the way through the shuffle.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(4).to_numpy() + batch.column(5).to_numpy()
            apart = np.array([bits_apart(*(np.frombuffer(batch.column(k)[i].as_buffer(), np.uint8) for k in (6, 7)))
                              for i in range(batch.num_rows)], dtype=np.int64)
            keep = pa.array((100 + percent) * apart <= (100 - percent) * total)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in range(4)], batch.schema.names[:4])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, COMPARED):
                part = batch.slice(i, COMPARED)
                texts = pa.concat_arrays([part.column(2), part.column(3)]).dictionary_encode()
                sets = _sets(texts.dictionary, words)
                firsts = [[first_places(s, order, percent) for order in FURTHER_ORDERS] for s in sets]
                keep = []
                for a, b in texts.indices.to_numpy().reshape(2, -1).T:
                    total = len(sets[a]) + len(sets[b])
                    keep.append(all(may_be_alike(x, y, total, percent) for x, y in zip(firsts[a], firsts[b]))
                                and (100 + percent) * common(sets[a], sets[b]) >= percent * total)
                yield pa.RecordBatch.from_arrays([part.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], ["a", "b"])

    one = sifted(described.select("key", "text_hash", "n", "wide"), pairs.select(F.explode(F.array("a", "b")).alias("key")),
                 "key").groupBy("key").agg(*(F.min(c).alias(c) for c in ("text_hash", "n", "wide")))
    for side in "ab":
        pairs = pairs.join(one.select(F.col("key").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in one.columns[1:])), side)
    pairs = stored(pairs.select("a", "b", *(f"{side}_{c}" for c in one.columns[1:] for side in "ab")).mapInArrow(
        near, "a long, b long, a_text_hash long, b_text_hash long"), "near")
    sought = pairs.select(F.explode(F.array("a_text_hash", "b_text_hash")).alias("key"))
    texts = sifted(docs.select(F.xxhash64("text").alias("hash"), "text"), sought, "hash").dropDuplicates(["hash"])
    both = pairs
    for side in "ba":
        both = both.join(texts.select(F.col("hash").alias(f"{side}_text_hash"), F.col("text").alias(f"{side}_text")),
                         f"{side}_text_hash")
    links = stored(both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long"), "links")
    discard(pairs)
    return links


def meetings(rows: list[np.ndarray], percent: int = PERCENT, closest: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of pairs of sets of different groups that share a token and that sizes, places and bitmaps still allow.

    ``rows`` are the columns token, key, n, place, before, root and bits, one row
    for each set of a token, in the order of tokens. Two sets mostly share many
    tokens. Where the token ``before`` is the same in both, they have met there
    already and are left out, so a pair comes up seldom more than a few times.
    ``closest`` asks only for a set's partner of the most similar bitmap in each
    other group.
    """
    def allowed(n, place, root, bits, i, j) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of row i (one, or one for each j) and rows j that are possible: which, and how many bits differ."""
        possible = 1 + np.minimum(n[i] - 1 - place[i], n[j] - 1 - place[j])
        ok = np.flatnonzero((root[i] != root[j]) & ((100 + percent) * possible >= percent * (n[i] + n[j])))
        i, j = i[ok] if np.ndim(i) else i, j[ok]
        apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=-1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (n[i] + n[j])
        return ok[near], apart[near]

    def few(token, key, n, place, before, root, bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At tokens of few sets, all tokens at once: each row with the next, then with the second next and so on."""
        i = np.arange(len(token))
        for step in range(1, CROWDED):
            i = i[i < len(token) - step]
            i = i[token[i] == token[i + step]]
            new = i[before[i] != before[i + step]]
            new = new[allowed(n, place, root, bits, new, new + step)[0]]
            yield key[new], key[new + step]

    def many(key, n, place, before, root, bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At one token of many sets; members of its largest group are not compared with each other."""
        _, which, members = np.unique(root, return_inverse=True, return_counts=True)
        largest_last = np.lexsort((which, members[which]))
        key, n, place, before, root, bits = (x[largest_last] for x in (key, n, place, before, root, bits))
        for i in range(len(key) - members.max()):
            j = np.arange(i + 1, len(key))
            ok, apart = allowed(n, place, root, bits, i, j)
            j = j[ok]
            if closest:
                j = j[np.lexsort((apart, root[j]))]
                j = j[np.unique(root[j], return_index=True)[1]]
            j = j[before[j] != before[i]]
            yield np.full(len(j), key[i]), key[j]

    first = np.flatnonzero(np.diff(rows[0], prepend=~rows[0][:1]))
    sets = np.diff(first, append=len(rows[0]))
    crowded = (sets >= CROWDED) | closest
    yield from few(*(x[np.repeat(~crowded, sets)] for x in rows))
    for a, m in zip(first[crowded], sets[crowded]):
        yield from many(*(x[a:a + m] for x in rows[1:]))


def _across(shared: DataFrame, percent: int, closest: bool) -> DataFrame:
    """The pairs (a, b) of :func:`meetings`, once each; rows of a token must come one after another."""
    def pairs_of(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for x, y in meetings(rows, percent, closest):
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            *numbers, bits = batch.columns
            now = [c.to_numpy().astype(np.int64) for c in numbers]
            now.append(np.frombuffer(b"".join(bits.to_pylist()), dtype=_U).reshape(-1, BITS // 64))
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            cuts = np.flatnonzero(np.diff(held[0])) + 1
            if len(cuts):
                yield from pairs_of([c[:cuts[-1]] for c in held])
                held = [c[cuts[-1]:] for c in held]
        if held is not None and len(held[0]):
            yield from pairs_of(held)

    return shared.select("token", "key", "n", "place", "before", "root", "bits").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Groups of texts joined by links: sets of word n-grams whose Jaccard similarity is ``percent`` or more.

    Returns, one row per input row, the id column, ``n_shingles`` (size of the
    set) and ``component_id``, the smallest id reachable by links. A-Z count
    as a-z. A text with fewer words is one n-gram of them all; a text without
    words, or null, has an empty set and is linked with nothing.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(_described(texts, words), "described")
    rows = described.where("not is_token").select("id", "n", "key")
    bitmaps = described.where("not is_token").select("key", "bits").dropDuplicates(["key"])
    frequent = described.where("is_token").groupBy("key").agg(F.sum("n").alias("times")).orderBy(
        F.desc("times"), "key").limit(FREQUENT).collect()
    table = np.array([(r["key"] & (2**64 - 1), r["times"]) for r in frequent], dtype=_U).reshape(-1, 2)
    table = table[np.argsort(table[:, 0])]

    by_token = Window.partitionBy("token")
    first = _prefixes(texts.select("text"), words, percent, table[:, 0], table[:, 1].astype(float))
    shared = stored(first.withColumn("low", F.min("key").over(by_token)).withColumn("high", F.max("key").over(by_token))
                    .withColumn("held", F.count("*").over(by_token)).where("low < high").drop("low", "high").dropDuplicates(["token", "key"]), "shared")

    def grouped(roots: DataFrame, least: int) -> DataFrame:
        """Rows of the tokens of ``least`` sets or more that are still in several groups, with bitmaps."""
        known = shared.where(F.col("held") >= least).join(roots, F.col("key") == F.col("node"), "left").withColumn(
            "root", F.coalesce("root", "key")).drop("node")
        apart = known.withColumn("low", F.min("root").over(by_token)).withColumn(
            "high", F.max("root").over(by_token)).where("low < high").drop("low", "high", "held")
        before = F.lag("token").over(Window.partitionBy("key").orderBy("place"))
        return apart.join(bitmaps, "key").withColumn("before", F.coalesce(before, "key")).repartition("token").sortWithinPartitions("token")

    def chained() -> DataFrame:
        """Pairs of neighbours among the sets that have a token early, in drawn orders."""
        turn = Window.partitionBy("token").orderBy(F.xxhash64(F.pmod("token", F.lit(ORDERS)), "key"), "key")
        early = shared.withColumn("no", F.row_number().over(Window.partitionBy("key").orderBy("place", "token")))
        near = early.where(F.col("no") <= CHAINED).select("key", "n", "place", *(
            F.lag(c).over(turn).alias(f"other_{c}") for c in ("key", "n", "place")))
        possible = 1 + F.least(F.col("n") - 1 - F.col("place"), F.col("other_n") - 1 - F.col("other_place"))
        return near.where((100 + percent) * possible >= percent * (F.col("n") + F.col("other_n"))).select(
            F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct()

    tried = links = roots = None
    used = [shared, described]
    for step in ("chains", "closest", "full lists"):
        if step == "chains":
            pairs = chained()
        else:
            pairs = _across(grouped(roots, CROWDED if step == "closest" else 2), percent, step == "closest").join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        used.append(pairs)
        if tried is not None and pairs.isEmpty():
            continue
        linked = _links(pairs, described.where("not is_token"), texts.select("text"), words, percent)
        tried, links = (pairs, linked) if tried is None else (tried.union(pairs), links.union(linked))
        roots = components(links)
        used += [linked, roots]

    labelled = stored(rows.join(roots, F.col("key") == F.col("node"), "left").select(
        "id", "n", F.coalesce("root", "key").alias("root")), "labelled")
    discard(*used)
    least = labelled.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return labelled.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
