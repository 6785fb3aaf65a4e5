"""Find credentials in texts, and tell widely copied examples from live ones by who shares them.

Only built-in column functions run here. Candidates are found by pattern; the
hash of each is counted over the corpus by repository and owner. One that many
owners or many repositories carry is an example from some manual; one that a
few repositories of few owners carry looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.store import stored

#: Kinds in the order in which spans that start together stand: pattern of what leads to the value, of the value,
#: and the least length of the value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    "access": ("", r"AKIA[A-Z0-9]{16,}", 20),
    "hex": ("", r"[0-9a-f]{24,}", 24),
    "bare": (r"(?<![A-Za-z0-9+/_=.-])", r"[A-Za-z0-9+/_-]{20,}", 20),
}
BASE = ("assign", "access", "hex")
MOST_OWNERS = 5  # owners that share a live credential, at most
MOST_REPOSITORIES = 20  # that share one, at most; an owner may use it in several
MASK = "[secret]"
_SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost and not overlapping, in code points with the end left out.

    Marks put around every match cut the text into pieces; their lengths add up
    to the places. Control characters used as marks are swapped for others
    first, which no pattern tells apart.
    """
    lead, value, least = PATTERNS[kind]
    pieces = F.split(F.regexp_replace(text, f"({lead})({value})", "\u0001$1\u0002$2\u0001"), "\u0001")

    def step(acc: Column, piece: Column) -> Column:
        lead_length = F.instr(piece, "\u0002") - 1  # -1 in pieces between matches
        length = F.char_length(piece) - (lead_length >= 0).cast("int")
        secret = F.substring_index(piece, "\u0002", -1)
        good = (lead_length >= 0) & (F.char_length(secret) >= least)
        if kind == "bare":
            good = good & secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
        span = F.struct(acc["at"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
                        (acc["at"] + length).alias("end"), F.lit(kind).alias("kind"), secret.alias("value"))
        return F.struct((acc["at"] + length).alias("at"),
                        F.when(good, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, zero, step, lambda acc: acc["spans"])).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with ``mask`` in place of each of the ordered spans; parts that overlap one before are cut once."""
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, zero,
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.greatest(F.lit(0), s["start"] - acc["at"])),
                     F.lit(mask)).alias("done"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.char_length(text))))).otherwise(text)


def scan_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "source",
                 most_owners: int = MOST_OWNERS, keep: list[str] | None = None,
                 most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Add the credentials of every text to the columns ``keep`` of ``docs`` (all, if None), one row per input row.

    New columns replace old ones of the same name: ``base_spans`` (assignments
    to secret-like names, access keys, long hexadecimal runs, each by start),
    ``added_spans`` (other long tokens of letters and digits that look live)
    and ``live_spans`` (all of these that at most ``most_owners`` owners and
    ``most_repositories`` repositories share). A span has
    start, end, kind and value. A null text has none. An owner is the part of
    the repository name before the first slash; a null name is an owner too.
    """
    new = ["base_spans", "added_spans", "live_spans"]
    kept = [c for c in keep or docs.columns if c not in new]
    clean = F.translate(F.coalesce(F.col(text_col), F.lit("")), "\u0001\u0002", "\u0003\u0003")
    base = F.array_sort(F.concat(*(_spans(clean, k) for k in BASE)))
    found = docs.select(*kept, F.struct(
        base.alias("base"), _spans(clean, "bare").alias("bare"),
        F.coalesce(F.col(repository_col), F.lit("")).alias("repository")).alias("_found"))
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "scanned")
    apart = F.filter("_found.bare", lambda b: ~F.exists(
        "_found.base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    each = (found.select("_row", "_found.repository", F.explode(F.concat("_found.base", apart)).alias("span"))
            .withColumn("hash", F.sha2("span.value", 256)))
    shared = each.select("hash", "repository").distinct().groupBy("hash").agg(
        F.count("*").alias("repositories"),
        F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners"))
    few = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    live = each.join(shared.where(few), "hash").groupBy("_row").agg(
        F.array_sort(F.collect_list("span")).alias("live_spans"))
    none = F.array().cast(f"array<{_SPAN}>")
    live_spans = F.coalesce("live_spans", none)
    return found.join(live, "_row", "left").select(
        *kept, F.col("_found.base").alias("base_spans"),
        F.filter(live_spans, lambda s: s["kind"] == "bare").alias("added_spans"), live_spans.alias("live_spans"))
