"""Ranked documents against scores of all documents."""

import collections
import math
import random
import re

import numpy as np
import pytest

from switchboard.llm import ranking
from switchboard.llm.ranking import best_documents, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def plain_ranks(docs, items, k):
    """The score of every document for every item."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // max(1, length)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    """Texts made up for the test, with words from very common to rare, copies, and odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé7", k=4)) for _ in range(300)]

    def prose(n):
        return " ".join(words[min(299, int(rng.expovariate(0.03)))] for _ in range(n))

    texts = [prose(rng.randint(1, 60)) for _ in range(500)] + ["Same, SAME same!"] * 40
    texts += [None, "", "...", words[0] * 500, prose(20000), "ÉtÉ été"]
    items = [(i, prose(rng.randint(1, 12))) for i in range(30)]
    items += [(50, "same"), (50, "same"), (51, None), (52, "nosuchterm"), (53, "été same same"), (None, words[3])]
    return [(i * 7 % 1000, t) for i, t in enumerate(texts)], items


@pytest.mark.parametrize("blocks", [False, True])
def test_ranks_match_all_scores(spark, tables, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(ranking, "BLOCK_ITEMS", 5)
    docs, items = tables
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_ranks(docs, items, 5)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0


def test_reading_stops_with_exact_scores():
    rng = np.random.default_rng(2)
    ids = rng.permutation(5000)
    lists, total = [], np.zeros(5000, np.int64)
    for size in (5000, 3000, 200, 7):
        docs = rng.permutation(5000)[:size]
        impacts = np.sort(rng.integers(0, 50, size))[::-1]
        total[docs] += impacts
        lists.append((docs, impacts))
    place, score = best_documents(lists, ids, 20)
    want = np.lexsort((ids, -total))[:20]
    assert place.tolist() == want.tolist() and score.tolist() == total[want].tolist()
