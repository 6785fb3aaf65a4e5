"""Corpus operators against plain versions of the same rules, on small tables with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import in_pieces, mixed_sources
from switchboard.llm.fingerprints import edited_neighbours
from switchboard.llm.jaccard import bits_apart, meetings, near_duplicates, wide_bitmap
from switchboard.llm.language import identify_language, train_models
from switchboard.llm.mixing import mix_sources, source_targets, split_quotas
from switchboard.llm.phrases import remove_repeats
from switchboard.llm.pieces import encode_pieces
from switchboard.llm.queries import top_inner_products
from switchboard.llm.search import top_products
from switchboard.llm.secrets import masked, scan_secrets, written
from switchboard.llm.store import stored
from switchboard.llm.suffixes import repeated_stretches
from switchboard.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long"


def word_rows() -> list[tuple]:
    """Texts made up for the test: near copies, shared passages, repeats within a text, and odd ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(40, 160))
        if i % 3 == 0:
            words[20:20] = passage
        texts.append(" ".join(words))
        for _ in range(i % 4):
            copy = list(words)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy).upper() if i % 8 == 1 else "  ".join(copy))
    texts += [None, None, "", " \t", "one", "one", "One two", "x " * 90, "x " * 90, texts[0], "a b c d e " * 3000]
    return [(i * 3, t, "en", f"s{i % 4}" if i % 9 else None, 0, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(word_rows(), SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in word_rows():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in range(20):
        for i in sets:
            for j in sets:
                if root[j] < root[i] and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("sets", [2, 40])
def test_sets_that_share_many_tokens_meet_once(sets):
    # every set has the same 20 first tokens, and bitmaps that allow every pair
    token, key = (x.ravel() for x in np.meshgrid(np.arange(20) + 100, np.arange(sets), indexing="ij"))
    before = np.where(token > 100, token - 1, key)
    rows = [token, key, np.full(len(key), 80), token - 100, before, key, np.zeros((len(key), 8), np.uint64)]
    met = collections.Counter((min(p), max(p)) for x, y in meetings(rows) for p in zip(x.tolist(), y.tolist()))
    assert met == {(a, b): 1 for b in range(sets) for a in range(b)}


def test_wide_bitmaps_tell_long_sets_apart():
    rng = np.random.default_rng(5)
    tokens = np.unique(rng.integers(0, 1 << 63, 9000).astype(np.uint64))
    for x, y in ((tokens[:4000], tokens[2000:6000]), (tokens[:4000], tokens[1000:6200]), (tokens[:4000], tokens[100:4100])):
        differ = len(np.setxor1d(x, y))
        apart = bits_apart(*(np.frombuffer(wide_bitmap(s), np.uint8) for s in (x, y)))
        assert 0.6 * differ < apart <= differ


def windows(rows, n):
    return collections.Counter(tuple(w[k:k + n]) for w in (split(r[1]) for r in rows) for k in range(len(w) - n + 1))


def covered(words, counts, n):
    return {j for k in range(len(words) - n + 1) if counts[tuple(words[k:k + n])] > 1 for j in range(k, k + n)}


def test_repeats_are_removed_to_the_word(docs):
    counts = windows(word_rows(), 35)
    want = {}
    for i, text, *_ in word_rows():
        w = split(text)
        gone = covered(w, counts, 35)
        want[i] = len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == want


def test_repeated_stretches_are_real_and_found(docs):
    rows = [r for r in word_rows() if not (r[1] or "").startswith(("x ", "a b c"))]
    counts = windows(rows, 50)
    found = collections.defaultdict(set)
    for r in repeated_stretches(docs.where(~F.coalesce(F.col("text").rlike("^(x |a b c)"), F.lit(False)))).collect():
        found[r["doc_id"]].update(range(r["start"], r["end"]))
    want = {r[0]: covered(split(r[1]), counts, 50) for r in rows}
    assert all(found[i] <= words for i, words in want.items())
    assert {i for i, words in want.items() if words} == {i for i in found if found[i]}
    assert sum(map(len, found.values())) >= 0.98 * sum(map(len, want.values()))


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(300)]
    bad = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    rows = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in top_products(rows, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got[r[0]].append((r[2], r[3]))
    for i, v in vectors[::20]:
        scores = sorted((-float(np.dot(v, x)), j) for j, x in vectors if j != i)[:5]
        assert got[i] == [(j, -s) for s, j in scores]
    assert len(got) == 15
    assert top_products(rows.where("false"), F.lit(True), 5).count() == 0


def test_search_leaves_out_embeddings_that_are_not_finite(spark, tmp_path):
    good = [(i, [float(i), 1.0]) for i in range(5)]
    bad = [(7, [float("inf"), 1.0]), (8, [float("nan"), 9.0]), (9, [None, 9.0]), (20, [float("-inf"), 1.0])]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = top_inner_products(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, rank, rank, 64 * 64) for rank in range(1, 5)]


def test_pieces_match_the_library_and_cover_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["", None, " ", "  two  spaces ", "▁ mark", "line\nbreak\ttab", "日本語 😀 é", "<s> </s> <unk>", "word " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_pieces(rows, path).collect():
        text = texts[r["doc_id"]] or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids)
        ends = np.frombuffer(r["piece_ends"], "<u4").astype(int)
        assert len(ends) == len(ids) and (np.diff(ends) >= 0).all() and ends[-1] == len(text.encode())


def test_secret_spans_and_owners(spark):
    # credentials made up for the test
    live, example = "AKIA" + "Q1W2E3R4T5Y6U7I8", "0123456789abcdef" * 2
    rows = [(1, f"é😀 secret: abcdefgh and {live}", "a/one"), (2, None, None), (3, 'token = "short" \u0001 api_key=x1', "b")]
    rows += [(10 + i, f"see {example} there", f"owner{i}/repo") for i in range(8)]
    found = {r[0]: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).select(
        "doc_id", written(F.col("base_spans")), F.size("live_spans"), masked(F.col("text"), F.col("live_spans"))).collect()}
    assert found[1][1] == "assign:3:19,access:24:44"
    assert found[1][3] == "é😀 [secret] and [secret]"
    assert found[2][1] == "" and found[3][1] == ""
    assert all(found[10 + i][1] == "hex:4:36" and found[10 + i][2] == 0 for i in range(8))


def test_examples_copied_by_one_owner_are_not_live(spark):
    # credentials made up for the test
    example, live = "0123456789abcdef" * 2, "fedcba9876543210" * 2
    rows = [(i, f"see {example}", f"owner/repo{i}") for i in range(30)]
    rows += [(100 + i, f"see {live}", f"owner/repo{i % 3}") for i in range(30)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r[0]: r[1] for r in found.select("doc_id", F.size("live_spans")).collect()} == {
        r[0]: int(r[0] >= 100) for r in rows}


def test_mix_meets_targets_and_repeats_itself(docs):
    first, again = (sorted(map(tuple, mix_sources(docs, block_words=500).drop("shards").collect()), key=str)
                    for _ in range(2))
    assert first == again
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for _, source, n, _, goal, words, *_ in first:
        taken[source] += words
        size[source] += n
        target[source] = goal
        assert words <= 3 * n
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert source_targets(["a", "b", None], [10, 10, 100]) == [22.5, 30.0, 67.5]
    dealt = split_quotas(np.array([7, 0, 30]), 5, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [7, 0, 30] and np.ptp(dealt.sum(axis=1)) <= 2


def test_copies_go_to_their_shards_in_drawn_order(docs):
    dealt = collections.Counter((r[0], shard) for r in mix_sources(docs, whole=True).where("taken > 0").select(
        "doc_id", "shards").collect() for shard in r[1])
    mixed = stored(mixed_sources(docs.sparkSession, docs, ""), "mixed")
    for rows in (mixed_sources(docs.sparkSession, docs, ""), in_pieces(docs.sparkSession, mixed, "")):
        found = rows.select("doc_id", F.spark_partition_id(), "place").collect()
        assert collections.Counter((r[0], r[1]) for r in found) == dealt
        assert [r[1:] for r in found] == sorted(r[1:] for r in found)
    assert max(dealt.values()) < 3 and len({shard for _, shard in dealt}) > 1


def test_mixed_documents_keep_their_whole_text(docs):
    texts = {r[0]: r[1] for r in word_rows()}
    taken, asked, longest = collections.Counter(), {}, collections.Counter()
    for r in mix_sources(docs).collect():
        asked[r["source"]] = r["target"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    for r in mixed_sources(docs.sparkSession, docs, "").collect():
        assert r["text"] == texts[r["doc_id"]]
        taken[r["source"]] += len(split(r["text"]))
    assert all(abs(taken[s] - asked[s]) <= longest[s] / 2 + 1 for s in asked)


def test_edits_borrow_from_the_next_document(docs):
    texts = {r[0]: r[1] or "" for r in word_rows()}
    order = sorted(texts, reverse=True)
    for r in edited_neighbours(docs).collect():
        text, after = texts[r["doc_id"]], texts[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        cut = len(text) // 3
        assert r["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert r["n_chars"] == len(text) and 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1


def test_language_and_toxicity_hold_on_unseen_documents(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.01/labels.parquet")
    unseen = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0")
    named = identify_language(unseen, train_models(docs))
    assert named.where("lang = lang_pred").count() >= 0.95 * unseen.count()
    scored = score_toxicity(unseen, train_toxicity(docs, labels)).join(labels, "doc_id").where("toxic is not null")
    assert scored.where("predicted = toxic").count() >= 0.93 * scored.count()


def test_every_labelled_document_teaches_toxicity(spark):
    # texts and labels made up for the test: each text has a word of its own
    rows = [(i, f"plain words {'rude' if i % 2 else 'kind'} own{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}",
             "en", i % 2) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(docs, docs.select("doc_id", "toxic"))
    taught = [r[1].encode() for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    for text in taught:
        buckets, _ = model.buckets(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert model.tongue[buckets[0][-1], 0] > model.tongue.min()  # the least stands for words never seen
    assert score_toxicity(docs, model).join(docs, "doc_id").where("predicted <> toxic").count() == 0


def test_training_leaves_no_copy_of_the_texts(spark):
    # texts and labels made up for the test
    docs = spark.createDataFrame([(i, f"plain {'rude' if i % 2 else 'kind'}", "en", i % 2) for i in range(40)],
                                 "doc_id long, text string, lang string, toxic int")
    work = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(work))
    train_toxicity(docs, docs.select("doc_id", "toxic"))
    assert set(os.listdir(work)) == before


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for found in (near_duplicates(none), remove_repeats(none), repeated_stretches(none), mix_sources(none),
                  edited_neighbours(none), scan_secrets(none), identify_language(none, train_models(none))):
        assert found.count() == 0


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "the cat", None)],
                                 "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_language(rows, train_models(rows)).where("doc_id < 3").collect()} == {"und"}
    assert re.fullmatch("en|und", identify_language(rows, train_models(rows)).where("doc_id = 3").first()["lang_pred"])
