"""Document fingerprints from spot signatures: short chains of content words that follow common words.

Common words stand all over running prose and hardly in menus, lists or
markup, so the chains after them mark what a text says. Only built-in column
functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish after which a chain starts.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux ce dans du elle est et la le les par pas pour que qui sur un une "
    "como con de del el en es las los no para por se su una y").split()
CHAIN = 2  # content words after the common word
FEW = 8  # chains below which a text is marked by all its pairs of words as well
BUCKET_ROWS = 2000  # documents sorted together, with at most MOST_BUCKETS such groups
MOST_BUCKETS = 10_000
_COARSE = 100
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


def with_signatures(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the sorted set of hashes of a text's chains; the start of the text counts as a common word.

    A text with few chains is marked by its pairs of neighbouring words too,
    and one of a single word, or with no letter, by its whole content.
    """
    # one column for each step, so that none is worked out twice
    rows = rows.withColumn("_plain", F.trim(F.regexp_replace(F.lower(text_col), _NOT_LETTERS, " ")))
    rows = rows.withColumn("_chains", F.filter(
        F.transform(F.split("_plain", f" (?=(?:{'|'.join(ANCHORS)}) )"), lambda s: F.substring_index(s, " ", CHAIN + 1)),
        lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "))) >= CHAIN))
    rows = rows.withColumn("_words", F.when(F.size("_chains") < FEW, F.split("_plain", " ")))
    few = F.when(F.size("_words") > 1, F.zip_with(
        F.slice("_words", F.lit(1), F.size("_words") - 1), F.slice("_words", F.lit(2), F.size("_words") - 1),
        lambda a, b: F.concat_ws(" ", a, b))).otherwise(
            F.array(F.when(F.col("_plain") == "", F.col(text_col)).otherwise(F.col("_plain"))))
    marks = F.when(F.col("_words").isNull(), F.col("_chains")).otherwise(F.concat("_chains", few))
    return rows.withColumn(name, F.sort_array(F.array_distinct(F.transform(marks, lambda s: F.hash(s))))).drop(
        "_plain", "_chains", "_words")


def fingerprint(signature: Column) -> Column:
    """A signature set as text, eight hexadecimal digits for each of its hashes."""
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.right(F.hex(h), F.lit(8)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes alone keep it below ``least``."""
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    shared = F.size(F.array_intersect(a, b))
    return F.when(bound < least, 0.0).otherwise(shared / F.greatest(F.size(a) + F.size(b) - shared, F.lit(1)))


def _range_bucket(key: Column, splits: list[int]) -> Column:
    """How many of the ordered ``splits`` are not above ``key``: first among every hundredth, then in that stretch."""
    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda s: s <= key))

    if not splits:
        return F.lit(0)
    # typed SQL literals keep the plan small for thousands of splits
    whole, coarse = (F.from_json(F.lit(str(x)), "array<bigint>") for x in (splits, splits[::_COARSE]))
    at = below(coarse)
    return F.when(at == 0, 0).otherwise((at - 1) * _COARSE + below(F.slice(whole, (at - 1) * _COARSE + 1, F.lit(_COARSE))))


def with_next(docs: DataFrame, key: str, order_last: list[str], carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``key``; the smallest is followed by the largest.

    Rows are sorted in many ranges of the key; each range also gets the first
    row of the range below it. ``key`` is a long without nulls.
    """
    count = docs.count()
    n = min(MOST_BUCKETS, -(-count // BUCKET_ROWS))
    splits = sorted(set(docs.agg(F.percentile_approx(
        key, [i / n for i in range(1, n)], max(10_000, 10 * n))).first()[0])) if n > 1 else []
    placed = docs.withColumn("_bucket", _range_bucket(F.col(key), splits))
    heads = sorted(placed.groupBy("_bucket").agg(F.max(key)).collect(), reverse=True)
    below = [(heads[(i + 1) % len(heads)][1], b) for i, (b, _) in enumerate(heads)]
    also = docs.sparkSession.createDataFrame(below, "_head long, _also int")  # at most MOST_BUCKETS rows
    placed = placed.join(F.broadcast(also), F.col(key) == F.col("_head"), "left")
    copies = F.array(F.struct(F.lit(0).alias("ghost"), F.col("_bucket").alias("at")),
                     F.struct(F.lit(1).alias("ghost"), F.col("_also").alias("at")))
    dealt = placed.withColumn("_in", F.explode(F.filter(copies, lambda c: c["at"].isNotNull())))
    dealt = dealt.select(*docs.columns, F.col("_in.ghost").alias("_ghost"), F.col("_in.at").alias("_at"))
    order = Window.partitionBy("_at").orderBy("_ghost", F.desc(key), *order_last)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in carried)).where("_ghost = 0").drop(
        "_ghost", "_at")


def edited_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edit, which ends in the start of the next document.

    The last third of the code points, rounded down, gives way to as many from
    the front of the next document by descending id; the last one is followed
    by the first. Returns the id column, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edit and to the next document) and ``length_class``, a
    partition by set size: sets that are half alike or more lie in one class or
    neighbouring ones. One row per input row; a null text is empty, a null id
    comes last, and rows of one id stand in order of their texts.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(with_signatures(texts, "text", "own"), "key", ["text"], ["text", "own"])
    length, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    rows = rows.select(
        "id", length.cast("long").alias("n_chars"), "own", F.col("next_own").alias("other"),
        F.concat(F.substring("text", 1, length - cut), F.substring("next_text", 1, cut)).alias("edited"))
    rows = with_signatures(rows, "edited", "new")
    return rows.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
        F.floor(F.log2(F.size("own"))).cast("int").alias("length_class"))
