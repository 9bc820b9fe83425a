"""SimHash fingerprints of texts, and the search for similar fingerprints.

Every term of a text votes on the 64 bits of its fingerprint: for a bit that the
term's hash sets, and against it otherwise, with the term's weight.  Texts that
share most terms differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved, whole_text

SPACE = r"[\x20\x09-\x0D]+"
# A term's weight is its length in characters up to this one: short words say little.
MOST_WEIGHT = 15
# Terms whose votes are added up in one 16-bit lane before lanes are widened.
LANE_TERMS = 2048
# Every lane of the mask counts one of four bits that lie 16 apart.
LANES = 0x0001000100010001


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the 64-bit ``fingerprint`` (long) of each row's whole text.

    ``keys`` must tell rows apart.  Terms are pairs of neighbouring words, in
    lower case, repeats included; a text of one word has that word as its term.
    Null and empty texts have fingerprint 0, and equal texts have equal
    fingerprints.
    """
    words = texts.select(*keys, F.split(F.lower(whole_text(text)), SPACE).alias("_w"))
    following = F.slice("_w", F.lit(2), F.size("_w"))
    terms = words.select(*keys, F.posexplode(F.arrays_zip(F.col("_w").alias("a"), following.alias("b"))).alias("_i", "_t"))
    # The last word has no follower and stands alone only where it is the whole text.
    terms = terms.where("_t.b IS NOT NULL OR _i = 0").select(
        *keys, F.expr(f"_i DIV {LANE_TERMS}").alias("_part"), F.xxhash64("_t.a", "_t.b").alias("_h"),
        F.least(F.lit(MOST_WEIGHT), F.length("_t.a") + F.coalesce(F.length("_t.b"), F.lit(0))).cast("long").alias("_n"))
    lanes = [F.sum(F.shiftrightunsigned("_h", k).bitwiseAND(F.lit(LANES)) * F.col("_n")).alias(f"_l{k}") for k in range(16)]
    parts = terms.groupBy(*keys, "_part").agg(F.sum("_n").alias("_n"), *lanes)
    votes = [F.sum(F.shiftrightunsigned(f"_l{b % 16}", 16 * (b // 16)).bitwiseAND(F.lit(0xFFFF))).alias(f"_b{b}")
             for b in range(64)]
    sums = parts.groupBy(*keys).agg(F.sum("_n").alias("_n"), *votes)
    bits = F.lit(0).cast("long")
    for b in range(64):
        bits = bits.bitwiseOR(F.when(F.col(f"_b{b}") * 2 > F.col("_n"), F.lit(1 << b if b < 63 else -(1 << 63)).cast("long"))
                              .otherwise(F.lit(0).cast("long")))
    return sums.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def within_radius(wanted: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """(wanted, found): for each fingerprint of ``wanted`` all those of
    ``fingerprints`` that differ in at most ``radius`` bits, itself included.

    The bits are cut into ``radius + spare`` blocks.  Two fingerprints within
    the radius agree in at least ``spare`` of them, so one table for each choice
    of ``spare`` blocks, keyed by these, finds every one.  A pair that several
    tables hold is reported by the first.  Fingerprints are taken once however
    often they occur.
    """
    n = radius + spare
    cuts = [round(64 * i / n) for i in range(n + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    tables = [sum(masks[i] for i in chosen) for chosen in combinations(range(n), spare)]
    signed = [F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in tables]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col("fingerprint").alias(name)).distinct()
        return rows.select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(m) for m in signed])).alias("_table", "_key"))

    differ = F.col("wanted").bitwiseXOR(F.col("found"))
    first = F.array_position(F.array(*[differ.bitwiseAND(m) == 0 for m in signed]), True) - 1
    pairs = keyed(wanted, "wanted").join(keyed(fingerprints, "found"), ["_table", "_key"])
    return pairs.where((F.bit_count(differ) <= radius) & (first == F.col("_table"))).select("wanted", "found")


def fingerprint_report(texts: DataFrame, radius: int = 3, every: int = 100) -> DataFrame:
    """Fingerprints of texts and of their edited versions.

    ``texts`` has doc_id, text, edited_text and, for each row, ``position`` and
    ``next_position``, which tell rows apart and name the row to compare with.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, and for documents whose id ``every`` divides, as a
    search over all documents, ``similar``: the number of different fingerprints
    within ``radius`` bits, its own included.
    """
    both = texts.select("doc_id", "position", "next_position", F.length(whole_text()).cast("long").alias("n_chars"),
                        F.sha2(whole_text("edited_text"), 256).alias("edited_sha256"),
                        F.posexplode(F.array(whole_text(), whole_text("edited_text"))).alias("_edited", "_text"))
    facts = ["doc_id", "position", "next_position", "n_chars", "edited_sha256"]
    prints = simhash(both, [*facts, "_edited"], "_text")
    one = saved(prints.groupBy(*facts).agg(F.max(F.when(F.col("_edited") == 0, F.col("fingerprint"))).alias("fingerprint"),
                                           F.max(F.when(F.col("_edited") == 1, F.col("fingerprint"))).alias("edited")),
                "fingerprints")
    following = one.select(F.col("position").alias("next_position"), F.col("fingerprint").alias("_next"))
    searched = within_radius(one.where(F.col("doc_id") % every == 0), one, radius)
    counts = searched.groupBy("wanted").agg(F.count(F.lit(1)).alias("_similar"))
    out = one.join(following, "next_position", "left").join(counts, F.col("fingerprint") == F.col("wanted"), "left")

    def text(c: Column) -> Column:
        return F.lower(F.lpad(F.hex(c), 16, "0"))
    return out.select(
        "doc_id", "n_chars", "edited_sha256", text(F.col("fingerprint")).alias("fingerprint"),
        text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("_similar")).alias("similar"))
