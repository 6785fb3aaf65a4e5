"""Mix sources to target weights: quotas per source, split exactly among output shards, filled with permuted blocks.

Every document falls into one block of its source by a hash of its id. A
source is taken as often as its target asks: whole rounds take every block,
the last round takes blocks in permuted order until the target is reached.
The blocks taken are dealt to the shards by a splitting tree: at each node the
number of blocks of each source that go left is a multivariate hypergeometric
draw, so every shard is a fair draw without replacement and their sum is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 200_000  # mean words of a block, in sources of up to MOST_BLOCKS such blocks
MOST_BLOCKS = 100_000  # of one source; the blocks of a larger source are larger
MOST_REPEATS = 3


def source_targets(names: list[str | None], sizes: list[int], most: float = MOST_REPEATS,
                   weights: tuple[float, ...] = (1, 2, 3)) -> list[float]:
    """Words each source should give; the targets sum to all words, unless every source is at its limit.

    Sources in code-point order, null last, weigh 1, 2, 3 and again from 1. No
    target exceeds ``most`` times the size of its source; what is cut off is
    shared among the others by weight until none is above.
    """
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    weight, size = np.zeros(len(names)), np.array(sizes, dtype=float)
    for rank, i in enumerate(order):
        weight[i] = weights[rank % len(weights)]
    target, full = np.zeros(len(names)), np.zeros(len(names), dtype=bool)
    while not full.all():
        left = max(0.0, size.sum() - most * size[full].sum())
        target = np.where(full, most * size, left * weight / weight[~full].sum())
        above = ~full & (target > most * size)
        if not above.any():
            break
        full |= above
        target = np.where(full, most * size, target)
    return target.tolist()


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``blocks[s]`` blocks of each source to ``shards`` shards of near-equal block counts.

    Returns counts by shard and source. Each node of the tree draws the blocks
    of its left half from its own without replacement.
    """
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    draw = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(draw, left, rng), split_quotas(blocks - draw, shards - left, rng)])


def _draw(seed: int, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                shards: int = 16, seed: int = 1, block_words: int = BLOCK_WORDS, whole: bool = False) -> DataFrame:
    """How many words the mix takes of every document, and where they go; one row per input row.

    Returns the id and source columns, ``size`` (words of the text, 0 for
    null), ``source_size``, ``target`` (words asked of the source), ``taken``
    (words taken, repeats counted), ``rounds`` (times the whole document is
    taken), ``part`` (words taken from its front besides) and ``shards`` (the
    output shard of each of these copies), and ``place``, which orders the
    documents within a shard. At most one document of a source is taken in
    part, so each source meets its target to the word; if ``whole``, that one is
    taken whole or not at all, whichever comes nearer. Only a row per source
    and per block of about ``block_words`` words is summed up in one place; a
    source that holds most rows has more blocks.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["source"] for r in sources], [r["size"] for r in sources])
    rows = []
    for i, (r, target) in enumerate(zip(sources, targets)):
        asked, size = int(target + 0.5), r["size"]
        rounds, rest = divmod(asked, size) if size else (0, 0)
        rows.append((i, r["source"], size, float(target), rounds, rest, min(MOST_BLOCKS, max(1, -(-size // block_words)))))
    plan = spark.createDataFrame(
        rows, "source_no int, source string, source_size long, target double, rounds long, rest long, n_blocks long")

    placed = (sized.join(F.broadcast(plan) if len(rows) <= 10_000 else plan,
                         sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
              .withColumn("block", F.pmod(_draw(seed, "id"), F.col("n_blocks"))))
    blocks = (placed.groupBy("source_no", "block", "rounds", "rest").agg(F.sum("size").alias("words"))
              .withColumn("turn", _draw(seed + 1, "source_no", "block")))
    in_turn = Window.partitionBy("source_no").orderBy("turn", "block")
    blocks = (blocks.withColumn("before", F.sum("words").over(in_turn) - F.col("words"))
              .withColumn("left", F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("before"))))
              .withColumn("copies", F.col("rounds") + (F.col("left") > 0).cast("long")))
    blocks = stored(blocks.withColumn("dealt", F.sum("copies").over(in_turn) - F.col("copies")), "blocks")

    counts = {r[0]: r[1] for r in blocks.groupBy("source_no").agg(F.sum("copies")).collect()}
    quotas = split_quotas(np.array([counts.get(i, 0) for i in range(len(rows))], dtype=np.int64),
                          shards, np.random.default_rng(seed)) if rows else np.zeros((shards, 0), np.int64)
    ends = spark.createDataFrame([(i, e) for i, e in enumerate(np.cumsum(quotas, axis=0).T.tolist())],
                                 "source_no int, ends array<long>")
    dealt = (blocks.join(ends, "source_no").select(
        "source_no", "block", "left", F.expr(
            "transform(sequence(1, copies), i -> size(filter(ends, e -> e < dealt + i)))").alias("all_shards"))
        .where("size(all_shards) > 0 and all_shards is not null"))
    dealt = blocks.select("source_no", "block").join(dealt, ["source_no", "block"], "left")

    part = F.greatest(F.lit(0), F.least("size", F.coalesce("left", F.lit(0)) - F.col("reached") + F.col("size")))
    if whole:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)
    in_block = Window.partitionBy("source_no", "block").orderBy("place", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("place", _draw(seed + 2, "id"))
            .withColumn("reached", F.sum("size").over(in_block))
            .join(dealt, ["source_no", "block"])
            .withColumn("part", part)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    (F.col("size") * F.col("rounds") + F.col("part")).alias("taken"), "rounds", "part",
                    F.slice(F.coalesce("all_shards", F.array().cast("array<int>")), F.lit(1),
                            (F.col("rounds") + (F.col("part") > 0).cast("int")).cast("int")).alias("shards"),
                    "place"))
