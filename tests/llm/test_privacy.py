"""Personal data against plain patterns, and terms that reveal an entity in a small corpus."""

import random
import re

import pytest
from pyspark.sql import functions as F

from switchboard.llm.privacy import KINDS, personal_spans, sanitised, scan_personal_data

# all names, addresses and numbers here are made up for the test
CARD = "4000 0000 0000 0002"


def plain_spans(text):
    """The rules of each kind, as plain patterns read from every place."""
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m)]


def test_spans_match_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "x@y.z", "@@", ".", "-", " ", "1", "25", "255", "0256", "1.2.3.4", "+", "+4 (12) 345-678",
              CARD, "0" * 17, "é", "\n", "(", "%", "_"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20000)]
    texts += ["", CARD + "5", "9" * 5000, "a" * 5000, "1.1.1.1.1.1.1.1.1", "a@b.c@d.e@f.g", "+1" + "2" * 400]
    assert [t for t in texts if personal_spans(t) != plain_spans(t)] == []


@pytest.fixture(scope="module")
def letters(spark):
    """Letters in which two people's names stand near their addresses, one passage copied often, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    texts = [prose(40) for _ in range(200)]
    texts += [f"{prose(30)} Zorbina {prose(2)} zor@mail.example {prose(30)}" for _ in range(8)]
    texts += [f"{prose(9)} Kelmo {prose(2)} +44 (20) 555-0100 {prose(9)}" for _ in range(8)]
    texts += [f"{prose(9)} kelmo {prose(9)}" for _ in range(5)]
    texts += [f"{prose(9)} asks zorbina again"]
    passage = f"{prose(5)} unheardof {prose(3)} info@shop.example {prose(5)}"
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(40)]
    texts += [None, "", " ", "only@one.example", "word " * 30000 + CARD]
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, base_spans string")


def test_revealing_terms_are_found_everywhere(letters):
    rows = scan_personal_data(letters).collect()
    assert len(rows) == letters.count()
    found = {}
    for r in rows:
        assert [(s["rank"], s["start"], s["end"]) for s in r["base_spans"]] == personal_spans(r["text"] or "")
        for s in r["added_spans"]:
            found.setdefault((r["text"][s["start"]:s["end"]].lower(), s["kind"]), []).append(r["doc_id"])
    # a name that hardly stands without its address goes, also where the address is missing
    assert {k: len(v) for k, v in found.items()} == {("zorbina", "removed"): 9, ("kelmo", "generalised"): 13}


def test_sanitised_text(spark, letters):
    out = scan_personal_data(letters).withColumn(
        "clean", sanitised("text", F.concat("base_spans", "added_spans"))).collect()
    clean = " ".join(r["clean"] or "" for r in out)
    assert "zor@" not in clean and "orbina" not in clean and "elmo" not in clean and "555" not in clean
    assert clean.count("[email]") == 49 and clean.count("[phone]") == 8 and clean.count("[card]") == 1
    assert clean.count("[word]") == 13 and clean.count("unheardof") == 40
    assert all(r["text"] == r["clean"] for r in out if not r["base_spans"] + r["added_spans"])


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a@b.cd"), (1, "a@b.cd"), (1, "a@b.cd")], "doc_id long, text string")
    out = scan_personal_data(rows, keep=["doc_id"])
    assert sorted((r["doc_id"] or 0, r["base_spans"][0]["kind"]) for r in out.collect()) == [
        (0, "email"), (1, "email"), (1, "email")]
    assert scan_personal_data(rows.where("false")).count() == 0
    assert KINDS[:4] == ("email", "ip", "card", "phone")
