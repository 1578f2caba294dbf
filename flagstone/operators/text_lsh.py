"""Approximate text similarity join: SimHash bands, then exact scores.

Each text's word-count vector is projected on pseudo-random +/-1 directions
(one per bit, derived by hashing word and bit), and the signs form its
SimHash; two vectors agree on a bit with probability 1 - angle / pi.  Bits
are cut into bands, and two texts become candidates when any whole band
matches.  Candidates are scored exactly in the task where they meet, which
returns the similar ones only; a similar pair can be missed when no band
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.operators.text_similarity import pairs_in_blocks, word_counts


def band_signatures(counts: DataFrame, bands: int, rows: int) -> DataFrame:
    """(tid, band, signature) for word counts ``(tid, word, cnt)``."""
    bits = bands * rows
    lists = counts.groupBy("tid").agg(F.collect_list(F.struct("word", "cnt")).alias("wl"))
    signs = F.transform(
        F.sequence(F.lit(0), F.lit(bits - 1)),
        lambda j: F.aggregate("wl", F.lit(0).cast("long"),
                              lambda acc, e: acc + e["cnt"] * (F.pmod(F.xxhash64(e["word"], j), F.lit(2)) * 2 - 1))
        > 0)
    with_bits = lists.select("tid", signs.alias("bits"))
    banded = with_bits.select("tid", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("bits", b * rows + 1, rows), b))).alias("band", "signature"))
    return banded


def approximate_similarity_join(texts: DataFrame, threshold: float, bands: int = 16,
                                rows: int = 12) -> DataFrame:
    """Pairs (a, b), a left and b right text, a != b, with exact similarity >= threshold.

    Same input and output as the exact join; recall depends on the bands.
    """
    counts = word_counts(texts.select("tid", "text")).checkpoint(eager=True)
    sigs = band_signatures(counts, bands, rows).join(texts.select("tid", "left", "right"), "tid") \
        .select("tid", "left", "right", F.col("signature").alias("sig")).checkpoint(eager=True)
    met = sigs.groupBy("sig").agg(F.count_if("left").alias("lefts"), F.count_if("right").alias("rights")) \
        .where((F.col("lefts") > 0) & (F.col("rights") > 0))
    vectors = counts.groupBy("tid").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("m"), F.sum(F.col("cnt") * F.col("cnt")).alias("n"))
    return pairs_in_blocks(sigs, met, vectors, threshold).distinct()
