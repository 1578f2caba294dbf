"""Near-duplicate documents by an exact Jaccard join with a token-group matrix.

Texts with equal shingle sets are one entry.  Similar entries are put into
groups, by minimum hashes that they share, and are first compared with the
first of those that share one.  The matrix says which groups hold a
shingle.  It needs only each set's rarest shingles, because two linked sets
share at least one of those.  A set then meets the groups that the matrix
names.  It is compared with a group's members only if enough of it lies in
the union of the group's sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.llm.components import connected_components, roots
from flagstone.llm.shared import release_memory, store_table
from flagstone.llm.word_hashes import HashFilter, shingles

#: Most frequent shingles that are tried last; any number gives the same result.
FREQUENT = 1_000_000
GROUP_SETS = 256
MEETING_SETS = 1000
BANDS = 5
#: A set's shingles are counted in so many bins; two sets share no more than the bins' lower counts add up to.
BINS = 128
FULL = 255


def rare(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a linked set must share one: frequent ones come last in the order, else hashes decide."""
    need = -(-percent * len(tokens) // 100)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        tokens = tokens[np.argsort(frequent[at] == tokens, kind="stable")]
    return tokens[:len(tokens) - need + 1] if len(tokens) else tokens


def describe(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each document's set in short: ``doc_id, n_shingles, same, bands, rare, bins``."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(7).integers(1, 1 << 63, (BANDS, 2), np.uint64) | np.uint64(1)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = shingles(text or "", size)
                bands = [xxhash.xxh3_64_intdigest(np.array([(tokens * f).min() for f in pair]).tobytes(), seed=k)
                         for k, pair in enumerate(factors)] if len(tokens) else []
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()),
                             np.array(bands, np.uint64).view(np.int64), rare(tokens, sent.value, percent).view(np.int64),
                             np.minimum(np.bincount(tokens % BINS, minlength=BINS), FULL).astype(np.uint8).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "same", "bands", "rare", "bins"])
            out.insert(0, "doc_id", batch["doc_id"].values)
            yield out
        release_memory()

    return docs.mapInPandas(
        run, "doc_id long, n_shingles long, same binary, bands array<long>, rare array<long>, bins binary")


def union_bins(sets: pd.DataFrame) -> pd.DataFrame:
    """For each bin the most that a set of the group has there."""
    bins = np.frombuffer(b"".join(sets["bins"]), np.uint8).reshape(-1, BINS)
    return pd.DataFrame({"team": sets["team"].iloc[:1], "union": [bins.max(axis=0).tobytes()]})


def may_link(percent: int):
    """Column function: may a set be linked with one of a group, by sizes and bins?"""
    @F.pandas_udf("boolean")
    def test(n: pd.Series, bins: pd.Series, other_n: pd.Series, other_bins: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BINS).astype(np.int64) for x in (bins, other_bins))
        shared = np.minimum(np.where(a == FULL, 1 << 40, a), np.where(b == FULL, 1 << 40, b)).sum(axis=1)
        return pd.Series(shared * (100 + percent) >= percent * (n + other_n))

    return test


def frequent_shingles(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """Sorted hashes of at most FREQUENT shingles that over 20 documents have among their rare ones."""
    none = np.zeros(0, np.uint64)
    wide = percent - (100 - percent) // 2  # others move up where frequent ones are put last, so count those too

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [rare(shingles(text or "", size), none, wide) for text in batch["text"]]
            token, n = np.unique(np.concatenate(tokens), return_counts=True)
            yield pd.DataFrame({"token": token.view(np.int64), "n": n})
        release_memory()

    counts = docs.select("text").mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("count"))
    counts = store_table(counts.where("count > 20"), "frequent-shingles")
    top = counts.orderBy(F.desc("count"), "token").limit(FREQUENT).select("token").toPandas()
    return np.sort(top["token"].to_numpy(np.int64).view(np.uint64))


def links(docs: DataFrame, size: int, percent: int, meetings: DataFrame, members: DataFrame) -> DataFrame:
    """Links that join all that is linked when sets meet groups: ``a, b``.

    ``meetings`` has ``doc_id, team``, ``members`` has ``team, doc_id``.
    """
    meetings = store_table(meetings.distinct(), "meetings")
    # a group that many sets meet is copied for every MEETING_SETS of them
    parts = meetings.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / MEETING_SETS).cast("int").alias("parts"))
    meet = meetings.join(parts, "team").select(
        "doc_id", "team", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), F.lit(True).alias("asks"))
    own = members.join(parts, "team").select(
        "doc_id", "team", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"))
    roles = store_table(meet.unionByName(own), "roles")
    wanted = docs.sparkSession.sparkContext.broadcast(HashFilter.of(roles.select(F.xxhash64("doc_id"))))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[wanted.value.has(batch["hash"].to_numpy(np.int64))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [shingles(t or "", size).tobytes() for t in batch["text"]]})
        release_memory()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        asks, ids = rows["asks"].to_numpy(bool), rows["doc_id"].to_numpy()
        inside = np.flatnonzero(~asks)
        length = np.array([len(tokens[k]) for k in inside])
        every = np.concatenate([tokens[k] for k in inside])
        owner = np.repeat(np.arange(len(inside)), length)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        pairs = [np.zeros((2, 0), np.int64)]
        for k in np.flatnonzero(asks):
            low, high = np.searchsorted(every, tokens[k]), np.searchsorted(every, tokens[k], "right")
            if 100 * np.count_nonzero(high > low) < percent * len(tokens[k]):
                continue  # too little of the set is in the group's union
            hits = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange((high - low).sum())
            shared = np.bincount(owner[hits], minlength=len(inside))
            linked = ids[inside[100 * shared >= percent * (len(tokens[k]) + length - shared)]]
            pairs.append(np.stack((np.full(len(linked), ids[k]), linked)))
        # a link for each node to its root keeps what is connected, without listing all pairs
        nodes, place = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
        place = place.reshape(2, -1)
        root = nodes[roots(len(nodes), *place)] if len(nodes) else nodes
        return pd.DataFrame({"a": nodes, "b": root})[nodes != root]

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInPandas(sets, "doc_id long, tokens binary")
    return roles.join(texts, "doc_id").groupBy("team", "part").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by a Jaccard similarity of ``percent`` or more.

    Sets are distinct runs of ``size`` words after lower-casing A to Z.  A
    text of fewer words is one run; one without words, or null, has an empty
    set and is linked with nothing.  ``component_id`` is the smallest doc_id
    reachable by links, itself included.  Rows without a doc_id stay with a
    null component.  Repeated doc_ids are one document each time.  Other
    columns are ignored.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = docs.select("doc_id", lower.alias("text"))
    known = docs.where(F.col("doc_id").isNotNull())
    every = store_table(describe(docs, size, percent, frequent_shingles(known, size, percent)), "shingle-sets")
    rows = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = rows.groupBy("same").agg(F.min("doc_id").alias("first"))
    same = store_table(rows.select("doc_id", "same").join(first, "same").select("doc_id", "first"), "equal-sets")
    # sets are wide, so everything about them is worked out by doc_id alone and joined to them once
    distinct = same.where("doc_id = first").select("doc_id").distinct()
    bands = rows.select("doc_id", "bands").join(distinct, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    leads = bands.groupBy("band").agg(F.min("doc_id").alias("team"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = bands.join(leads, "band").where("doc_id != team").select("doc_id", "team")
    found = store_table(links(known, size, percent, near, near.select("team", F.col("team").alias("doc_id")).distinct()), "links")

    similar = connected_components(near.toDF("a", "b")).toDF("doc_id", "cluster")
    linked = connected_components(found).toDF("doc_id", "linked")
    clusters = store_table(distinct.join(similar, "doc_id", "left").join(linked, "doc_id", "left").select(
        "doc_id", F.coalesce("linked", "doc_id").alias("linked"), F.coalesce("cluster", "doc_id").alias("cluster")), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    teams = clusters.join(sizes, "cluster").select("doc_id", "linked", "size", F.xxhash64(
        "cluster", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / GROUP_SETS))).alias("team"))
    grouped = store_table(rows.select("doc_id", "rare", "bins", F.col("n_shingles").alias("n")).join(teams, "doc_id"), "groups")
    matrix = grouped.select(F.explode("rare").alias("token"), "linked", "team", "doc_id", "n")
    several = matrix.groupBy("token").agg(F.min("linked").alias("low"), F.max("linked").alias("high")).where("low < high").select("token")
    # stored first, so that its shuffle files are gone before all cells are shuffled
    cells = store_table(matrix.join(store_table(several, "shared-shingles"), "token"), "matrix")
    shared = cells.select("token", "doc_id", "n", F.col("linked").alias("own"), F.col("team").alias("own_team")).join(
        cells.groupBy("token", "team").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("linked").alias("first"),
                                           F.max("linked").alias("last")), "token").where(
        "own_team >= team AND (own != first OR own != last)").groupBy("doc_id", "team").agg(
        F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    # Of two sets, all but the rare shingles of one may be shared besides the rare ones that both have.
    most = F.col("shared") + F.ceil(F.greatest("n", "high") * percent / 100) - 1
    asked = shared.where(most * (100 + percent) >= percent * (F.col("n") + F.col("low"))).select("doc_id", "team", "n", "low")
    unions = grouped.where("size = 1").select("team", F.col("bins").alias("union")).unionByName(
        grouped.where("size > 1").select("team", "bins").groupBy("team").applyInPandas(union_bins, "team long, union binary"))
    asked = asked.join(grouped.select("doc_id", "bins"), "doc_id").join(unions, "team").where(
        may_link(percent)("n", "bins", "low", "union")).select("doc_id", "team")
    more = links(known, size, percent, asked, grouped.select("team", "doc_id"))

    edges = found.unionByName(more).unionByName(same.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    component = connected_components(edges).withColumnRenamed("node", "doc_id")
    return every.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
