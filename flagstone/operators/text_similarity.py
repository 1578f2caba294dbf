"""Exact threshold similarity join of texts by the cosine of word-count vectors.

A word is a maximal run of letters or digits after lower-casing.  Two equal
texts have similarity 1; otherwise the similarity is the cosine of their
word-count vectors, 0 when either has no word.

Comparing every pair is quadratic, so candidates come from exact filters and
are then scored exactly:

* Deletion signatures.  The words of x that y lacks carry at most (1 - t^2)
  of x's squared mass when cos(x, y) >= t, so deleting light words within
  that budget takes both texts to their common word set.  Texts sharing such
  a signature are candidates.  Feature texts over a small vocabulary mostly
  have a single signature (their word set), which makes this filter sharp
  where rare-word filters are blunt.
* Prefix tokens, for long texts with many deletion variants: words are
  ordered globally from rare to common, and each text keeps the shortest
  prefix whose remaining squared mass is below t^2 of its total.  Two texts
  with cosine >= t share a prefix word.

A signature that very many texts share is split: its texts are spread over
blocks, and each pair of blocks is compared in a task of its own, which only
returns similar pairs.

Up to a moderate number of texts, the filters cost more than they save, above
all at low thresholds.  All texts are then compared in such blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Above this many distinct words the vocabulary table is joined, not broadcast.
VOCABULARY_BROADCAST_LIMIT = 2_000_000
# Texts of a split signature that one task holds from each side.
BLOCK_TEXTS = 2_048
# Distinct words whose counts are compared at a time within a pair of blocks.
BLOCK_WORDS = 1_024
# Signatures that a task hands on at a time.
SIGNATURE_ROWS = 20_000
# Signatures of texts that are compared together in a task, about.
PART_SIGNATURES = 50_000
# Pairs of texts that share a prefix word, above which they are compared in blocks.
WORD_PAIRS = 32_768
# Texts on each side up to which all pairs are compared, and the words this may take.
FEW_TEXTS = 65_536
FEW_WORDS = 4_096


def words(text: Column) -> Column:
    """The words of a text: maximal runs of letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def text_id(text: Column) -> Column:
    """Compact join key for a text (128-bit digest of its UTF-8 bytes)."""
    return F.md5(F.encode(text, "UTF-8"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(tid, word, cnt) for a frame of distinct (tid, text)."""
    return (texts.select("tid", F.explode(words(F.col("text"))).alias("word"))
            .groupBy("tid", "word").agg(F.count(F.lit(1)).alias("cnt")))


def cosine_from_maps(a: Column, b: Column, na: Column, nb: Column) -> Column:
    """Cosine of two word-count maps given their squared norms (exact for equal vectors)."""
    dot = F.aggregate(F.map_entries(a), F.lit(0).cast("long"),
                      lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(b, e["key"]), F.lit(0)))
    return dot.cast("double") / F.sqrt((na * nb).cast("double"))


def deletion_signatures(words: list, counts: list, budget: float, limit: int) -> list | None:
    """The word set with every subset of total squared count <= budget removed: (digest, counts, dropped) each.

    ``counts`` are those of the words kept, in the order of the words, and
    ``dropped`` the words removed.  Returns None when there are more than
    ``limit`` such subsets.
    """
    masses = [c * c for c in counts]
    order = sorted(range(len(words)), key=lambda i: (masses[i], words[i]))
    removable = [i for i in order if masses[i] <= budget]
    chosen: list[int] = []
    found: list[frozenset] = []

    def walk(start: int, spent: float) -> bool:
        found.append(frozenset(chosen))
        if len(found) > limit:
            return False
        for j in range(start, len(removable)):
            i = removable[j]
            if spent + masses[i] > budget:
                break
            chosen.append(i)
            ok = walk(j + 1, spent + masses[i])
            chosen.pop()
            if not ok:
                return False
        return True

    if not walk(0, 0.0):
        return None
    signatures = []
    by_word = sorted(range(len(words)), key=lambda i: words[i])
    for dropped in found:
        kept = [i for i in by_word if i not in dropped]
        signatures.append((xxhash.xxh3_128_digest("\x1f".join(words[i] for i in kept)),
                           [counts[i] for i in kept], [words[i] for i in dropped]))
    return signatures


def _signature_column(vectors: DataFrame, threshold: float, limit: int) -> DataFrame:
    """The texts with a column ``sig``, a row per signature (``tid, n, sig, kept, dropped``); it is null for a text with too many."""
    slack = (1.0 - threshold * threshold) * (1.0 + 1e-9) + 1e-12
    kind = vectors.schema["tid"].dataType.simpleString()

    def signed(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tid, ws, cs, n in zip(batch["tid"], batch["words"], batch["counts"], batch["n"]):
                found = deletion_signatures(list(ws), [int(c) for c in cs], slack * float(n), limit)
                rows += [(tid, n, *s) for s in found] if found is not None else [(tid, n, None, None, None)]
                if len(rows) >= SIGNATURE_ROWS:
                    yield pd.DataFrame(rows, columns=["tid", "n", "sig", "kept", "dropped"])
                    rows = []
            yield pd.DataFrame(rows, columns=["tid", "n", "sig", "kept", "dropped"])

    return vectors.select("tid", "n", F.map_keys("m").alias("words"), F.map_values("m").alias("counts")).mapInPandas(
        signed, f"tid {kind}, n long, sig binary, kept array<int>, dropped array<string>")


def _count_matrix(texts: Iterable, places: dict, start: int) -> np.ndarray:
    """Counts per text of the words with places from ``start`` on, at most `BLOCK_WORDS` of them."""
    out = np.zeros((len(texts), min(BLOCK_WORDS, len(places) - start)))
    for row, entries in enumerate(texts):
        for e in entries:
            place = places.get(e["word"], -1) - start
            if 0 <= place < out.shape[1]:
                out[row, place] = e["cnt"]
    return out


def _share_words(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Which lists of words on the left have a word in common with which on the right."""
    out = np.zeros((len(left), len(right)), bool)
    having: dict = {}
    for side, lists in enumerate((left, right)):
        for row, found in enumerate(lists):
            for word in found:
                having.setdefault(word, ([], []))[side].append(row)
    for rows, columns in having.values():
        if rows and columns:
            out[np.ix_(rows, columns)] = True
    return out


def _similar_in_blocks(threshold: float):
    """Task that compares two blocks of texts and returns their similar pairs with the similarity.

    Where the texts come with the words ``dropped`` for their signature, pairs
    that dropped a common word are left to the signature that keeps it.
    """
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"a": left["tid"][:0], "b": right["tid"][:0], "similarity": pd.Series(dtype=float)})
        on_left = {e["word"] for entries in left["m"] for e in entries}
        common = sorted(on_left & {e["word"] for entries in right["m"] for e in entries})
        places = {word: i for i, word in enumerate(common)}
        dots = np.zeros((len(left), len(right)))
        for start in range(0, len(common), BLOCK_WORDS):
            dots += _count_matrix(left["m"], places, start) @ _count_matrix(right["m"], places, start).T
        dots /= np.sqrt(left["n"].to_numpy(float)[:, None] * right["n"].to_numpy(float)[None, :])
        similar = dots >= threshold
        if "dropped" in left:
            similar &= ~_share_words(left["dropped"], right["dropped"])
        i, j = np.nonzero(similar)
        pairs = pd.DataFrame({"a": left["tid"].to_numpy()[i], "b": right["tid"].to_numpy()[j], "similarity": dots[i, j]})
        return pairs[pairs["a"] != pairs["b"]]
    return compare


def _similar_by_signature(threshold: float):
    """Task that compares the texts of each of its signatures and returns the similar pairs with the similarity.

    A pair is returned at the signature of all its common words only.  There,
    no dropped word is common, so the counts kept give the whole product.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["sig"].duplicated(keep=False)].sort_values("sig", ignore_index=True)
        sigs, tids, kept, dropped = (rows[c].to_numpy() for c in ("sig", "tid", "kept", "dropped"))
        norms, lefts, rights = rows["n"].to_numpy(float), rows["left"].to_numpy(bool), rows["right"].to_numpy(bool)
        starts = [0, *(np.flatnonzero(sigs[1:] != sigs[:-1]) + 1), len(rows)] if len(rows) else []
        found: list[tuple] = [(tids[:0], tids[:0], norms[:0])]
        for start, end in zip(starts, starts[1:]):
            left, right = start + np.flatnonzero(lefts[start:end]), start + np.flatnonzero(rights[start:end])
            if not len(left) or not len(right):
                continue
            counts = np.array(list(kept[start:end]), float)
            cosines = counts[left - start] @ counts[right - start].T / np.sqrt(norms[left][:, None] * norms[right][None, :])
            i, j = np.nonzero((cosines >= threshold) & (left[:, None] != right[None, :]))
            if len(i):
                apart = ~_share_words(dropped[left], dropped[right])[i, j]
                i, j = i[apart], j[apart]
                found.append((tids[left[i]], tids[right[j]], cosines[i, j]))
        return pd.DataFrame({name: np.concatenate(part) for name, part in zip(("a", "b", "similarity"), zip(*found))})
    return compare


def pairs_in_blocks(rows: DataFrame, hot: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs (a, b, similarity) among the texts of each signature of ``hot`` (``sig, lefts, rights``).

    ``rows`` has ``sig, tid, left, right`` and may have ``dropped``; ``vectors``
    has the word counts ``m`` of each ``tid`` and their squared norm ``n``.

    A text's block follows from its id.  Each left block meets each right
    block of its signature, so a text is sent once per block of the other side.
    """
    counts = vectors.select("tid", "n", F.transform(F.map_entries("m"), lambda e: F.struct(
        e["key"].alias("word"), e["value"].alias("cnt"))).alias("m"))
    carried = ["sig", "tid", "n", "m"] + [c for c in rows.columns if c == "dropped"]
    kind = rows.schema["tid"].dataType.simpleString()
    rows = rows.join(hot, "sig").join(counts, "tid")
    blocks = {side: F.greatest(F.lit(1), F.ceil(F.col(side) / BLOCK_TEXTS).cast("int")) for side in ("lefts", "rights")}

    def side(flag: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        return rows.where(flag).select(
            *[F.col(c).alias(c) for c in carried], F.pmod(F.xxhash64("tid"), blocks[own]).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), blocks[other] - 1)).alias(names[1]))

    left, right = side("left", "lefts", "rights", ("i", "j")), side("right", "rights", "lefts", ("j", "i"))
    return left.groupBy("sig", "i", "j").cogroup(right.groupBy("sig", "i", "j")).applyInPandas(
        _similar_in_blocks(threshold), f"a {kind}, b {kind}, similarity double")


def similarity_join(texts: DataFrame, threshold: float, signature_limit: int = 512) -> DataFrame:
    """All pairs (a, b), a != b, with similarity >= threshold.

    ``texts`` has distinct ``tid`` with ``text`` and boolean columns ``left``
    and ``right``; pairs go from a left text to a right text (a text can be
    both).  Returns ``a, b, similarity``.

    Candidates come from two exact filters.  If cos(x, y) >= t, the words of
    x missing from y carry at most (1 - t^2) of x's squared mass (Cauchy-
    Schwarz), so both texts reach their common word set by deleting light
    words within that budget: texts sharing a deletion signature are
    candidates.  Texts with more than ``signature_limit`` deletion variants
    (long texts) instead use prefix tokens, joined against every text's
    prefix tokens.  Few texts over few words are compared without a filter.
    """
    if not (0.0 < threshold <= 1.0):
        raise ValueError(f"similarity threshold must lie in (0, 1], got {threshold}")
    counts = word_counts(texts.select("tid", "text")).checkpoint(eager=True)
    vocabulary = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint(eager=True)
    n_words = vocabulary.count()
    small = n_words <= VOCABULARY_BROADCAST_LIMIT
    mass = F.col("cnt") * F.col("cnt")
    vectors = counts.groupBy("tid").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("m"),
        F.sum(mass).alias("n"))
    roles = texts.select("tid", "left", "right")
    sizes = roles.agg(F.count_if("left").alias("lefts"), F.count_if("right").alias("rights")).first()
    if n_words <= FEW_WORDS and sizes["lefts"] * sizes["rights"] <= FEW_TEXTS * FEW_TEXTS:
        everything = texts.sparkSession.createDataFrame([(0, *sizes)], "sig int, lefts long, rights long")
        return pairs_in_blocks(roles.withColumn("sig", F.lit(0)), F.broadcast(everything), vectors, threshold)
    ranked = counts.join(F.broadcast(vocabulary) if small else vocabulary, "word")
    per_text = Window.partitionBy("tid")
    before = per_text.orderBy("df", "word").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranked.withColumn("_norm", F.sum(mass).over(per_text))
              .withColumn("_before", F.coalesce(F.sum(mass).over(before), F.lit(0))))
    # Keep a word while the mass from it onwards still reaches t^2 of the total;
    # the slack only lengthens prefixes, which is always safe.
    keep = (F.col("_norm") - F.col("_before")).cast("double") >= \
        F.col("_norm").cast("double") * F.lit(threshold * threshold * (1.0 - 1e-9))
    signed = _signature_column(vectors, threshold, signature_limit).join(roles, "tid").checkpoint(eager=True)
    sig_rows = signed.where(F.col("sig").isNotNull())
    hot = sig_rows.groupBy("sig").agg(F.count_if("left").alias("lefts"), F.count_if("right").alias("rights")) \
        .where(F.col("lefts") * F.col("rights") > BLOCK_TEXTS * BLOCK_TEXTS).checkpoint(eager=True)
    split = not hot.isEmpty()
    plain = sig_rows.join(hot, "sig", "left_anti") if split else sig_rows
    parts = plain.count() // PART_SIGNATURES + 1
    by_signature = plain.groupBy(F.pmod(F.xxhash64("sig"), F.lit(parts)).alias("part")).applyInPandas(
        _similar_by_signature(threshold), "a {0}, b {0}, similarity double".format(texts.schema["tid"].dataType.simpleString()))
    if split:
        by_signature = by_signature.unionByName(
            pairs_in_blocks(sig_rows.select("sig", "tid", "left", "right", "dropped"), hot, vectors, threshold))
    long_texts = signed.where(F.col("sig").isNull()).select("tid", F.lit(True).alias("long"))
    if long_texts.isEmpty():
        return by_signature
    # Long left texts meet all right ones at their prefix words, the other left texts only long right ones.
    is_long = F.coalesce("long", F.lit(False))
    prefixes = ranked.where(keep).select("tid", "word").join(roles, "tid").join(long_texts, "tid", "left")
    prefixes = prefixes.select("tid", F.explode(F.array(
        F.struct(F.concat(F.lit("l"), "word").alias("sig"), (F.col("left") & is_long).alias("left"), "right"),
        F.struct(F.concat(F.lit("r"), "word").alias("sig"), (F.col("left") & ~is_long).alias("left"),
                 (F.col("right") & is_long).alias("right")))).alias("at")).select("tid", "at.*") \
        .where(F.col("left") | F.col("right")).checkpoint(eager=True)
    met = prefixes.groupBy("sig").agg(F.count_if("left").alias("lefts"), F.count_if("right").alias("rights")) \
        .where((F.col("lefts") > 0) & (F.col("rights") > 0)).checkpoint(eager=True)
    common = F.col("lefts") * F.col("rights") > WORD_PAIRS
    rare = prefixes.join(met.where(~common), "sig", "left_semi")
    by_prefix = (rare.where("left").select(F.col("tid").alias("a"), "sig")
                 .join(rare.where("right").select(F.col("tid").alias("b"), "sig"), "sig")
                 .where(F.col("a") != F.col("b")).select("a", "b"))
    candidates = by_prefix.distinct()
    va = vectors.select(F.col("tid").alias("a"), F.col("m").alias("ma"), F.col("n").alias("na"))
    vb = vectors.select(F.col("tid").alias("b"), F.col("m").alias("mb"), F.col("n").alias("nb"))
    scored = candidates.join(va, "a").join(vb, "b").select(
        "a", "b", cosine_from_maps(F.col("ma"), F.col("mb"), F.col("na"), F.col("nb")).alias("similarity"))
    of_long_texts = scored.where(F.col("similarity") >= F.lit(threshold)) \
        .unionByName(pairs_in_blocks(prefixes, met.where(common), vectors, threshold)).dropDuplicates(["a", "b"])
    return by_signature.unionByName(of_long_texts)
