"""The semantic cache, decided for a whole batch of rows in parallel.

Sequentially, rows arrive one by one.  A row whose text has a cache entry
with similarity >= t is a hit and takes the value and similarity of the most
similar entry (ties: stored entries by creation time then id, then new
entries by arrival).  Otherwise it is a miss: the classifier answers, the
row reports similarity 1.0, and its text and answer join the cache.  Hits
never join, so similarity is not transitive and the result depends on order.

The parallel plan (for one flag):

1. Group rows by word-count vector (texts equal up to case, order or
   punctuation share one); each group is decided at its first arrival, since
   a missed text matches its whole group afterwards and a hit stays a hit.
   This also keeps groups of identical texts from becoming cliques of pairs.
2. Groups with a stored entry within t are hits; they can never miss.
3. The other groups, linked when similar, form a graph ordered by first
   arrival.  The misses are exactly its greedy maximal independent set in
   that order, found in rounds: a text with no undecided earlier neighbour
   is a miss and its neighbours become hits.  Each round is a few joins and
   is checkpointed.  (Greedy MIS finishes in few rounds for most orders; see
   Blelloch, Fineman and Shun, SPAA 2012.)
4. Only the misses are classified, once each, and the answers are
   materialized before reuse.
5. Each row then takes the best of the stored entries and the misses that
   arrived before it: per text, the candidates that improve on all earlier
   ones form segments in arrival order, and each row joins its segment.

Choosing the misses never depends on an answer, so classification is one
stage after the rounds.

A classifier may also leave a question open (`decide_unless_unclear`).  Such a
reply is not stored, so whether a later row misses depends on the answers, and
the questions are asked within the rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.operators.text_similarity import similarity_join, words
from flagstone.session import checkpoint_dir

Classifier = Callable[[DataFrame], DataFrame]


@dataclass
class CacheDecisions:
    decisions: DataFrame   # input row columns + feature_value, is_cache_hit, similarity_score, entry_ref
    misses: DataFrame      # tid, text, first_arrival, value: the new cache entries
    rounds: int


def _row_texts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("_tid").agg(
        F.first("text").alias("text"),
        F.min("arrival").alias("first_arrival"),
        F.min_by("prompt", "arrival").alias("prompt"))


def vector_key(text: Column) -> Column:
    """Key shared exactly by texts with equal word-count vectors.

    Such texts have similarity 1 with each other and equal similarity to
    every other text.  A text without words is only similar to itself, so it
    keeps a key of its own.
    """
    w = words(text)
    return F.when(F.size(w) > 0, F.md5(F.concat(F.lit("v\u0001"), F.array_join(F.array_sort(w), "\u0001")))) \
        .otherwise(F.md5(F.concat(F.lit("t\u0001"), text)))


def row_groups(rows: DataFrame) -> DataFrame:
    """Rows grouped by word-count vector: key, first arrival, first text and its prompt.

    Within a group only the first-arriving text can miss: later texts of
    the group find it (or whatever covered it) at the same similarity.
    """
    return rows.groupBy("_gid").agg(
        F.min("arrival").alias("first_arrival"),
        F.min_by("text", "arrival").alias("text"),
        F.min_by("prompt", "arrival").alias("prompt"))


def best_stored_entries(texts: DataFrame, entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per text id, the most similar stored entry: (tid, entry_id, value, created_at, similarity).

    ``texts`` has ``_tid``; ``entries`` has ``_tid, entry_id, value,
    created_at``; ``pairs`` are similarity-join results (a = text, b = entry
    text).  Equal texts match with similarity 1.  Ties go to the earliest
    created_at, then the smallest entry_id.
    """
    exact = texts.select("_tid").distinct().join(entries, "_tid").select(
        F.col("_tid").alias("tid"), "entry_id", "value", "created_at", F.lit(1.0).alias("similarity"))
    near = pairs.join(entries.withColumnRenamed("_tid", "b"), "b").select(
        F.col("a").alias("tid"), "entry_id", "value", "created_at", "similarity")
    candidates = exact.unionByName(near)
    best = candidates.groupBy("tid").agg(F.min_by(
        F.struct("entry_id", "value", "created_at", "similarity"),
        F.struct((-F.col("similarity")).alias("s"), "created_at", "entry_id")).alias("e"))
    return best.select("tid", "e.*")


def greedy_misses(undecided: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Greedy maximal independent set of a graph in arrival order.

    ``undecided`` has ``tid``; ``edges`` has ``src, dst`` with src arriving
    before dst.  Returns the set (``tid``) and the number of rounds; each
    round decides at least the earliest open text.
    """
    undecided = undecided.select("tid").checkpoint(eager=True)
    live = edges.select("src", "dst").checkpoint(eager=True)
    found = []
    rounds = 0
    while not undecided.isEmpty():
        rounds += 1
        blocked = live.select(F.col("dst").alias("tid"))
        roots = undecided.join(blocked, "tid", "left_anti").checkpoint(eager=True)
        found.append(roots)
        knocked = live.join(roots.select(F.col("tid").alias("src")), "src", "left_semi") \
            .select(F.col("dst").alias("tid"))
        decided = roots.unionByName(knocked).distinct()
        undecided = undecided.join(decided, "tid", "left_anti").checkpoint(eager=True)
        live = (live.join(decided.select(F.col("tid").alias("src")), "src", "left_anti")
                .join(decided.select(F.col("tid").alias("dst")), "dst", "left_anti")
                .checkpoint(eager=True))
    spark = edges.sparkSession
    if not found:
        return spark.createDataFrame([], "tid string"), 0
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out, rounds


def decide(rows: DataFrame, entries: DataFrame, threshold: float, classify: Classifier) -> CacheDecisions:
    """Decide every row against the cache, as the sequential cache would.

    ``rows`` needs ``text``, ``prompt`` and a unique long ``arrival``; other
    columns pass through.  ``entries`` needs ``entry_id, text, value,
    created_at``, where created_at may be anything that sorts by age.  ``classify`` maps a frame with ``prompt`` to the same frame
    with a boolean ``value``; it only ever sees the misses, one row each.
    """
    rows, groups, stored, pairs = _compared(rows, entries, threshold)
    # Groups without a stored match, linked to similar such groups, earlier to later.
    open_groups = groups.select(F.col("_gid").alias("tid"), "first_arrival") \
        .join(stored.select("tid"), "tid", "left_anti")
    src = open_groups.select(F.col("tid").alias("a"), F.col("first_arrival").alias("_fa"))
    dst = open_groups.select(F.col("tid").alias("b"), F.col("first_arrival").alias("_fb"))
    edges = (pairs.join(src, "a").join(dst, "b").where(F.col("_fa") < F.col("_fb"))
             .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    miss_ids, rounds = greedy_misses(open_groups, edges)

    # Classify each missed group once, with its first row's prompt; keep the answers.
    to_ask = groups.join(miss_ids.withColumnRenamed("tid", "_gid"), "_gid")
    answered = classify(to_ask.select("_gid", "text", "first_arrival", "prompt"))
    misses = answered.select(F.col("_gid").alias("tid"), "text", "first_arrival",
                             F.col("value").cast("boolean").alias("value")).checkpoint(eager=True)
    return CacheDecisions(decisions=_row_decisions(rows, stored, pairs, misses), misses=misses, rounds=rounds)


def decide_unless_unclear(rows: DataFrame, entries: DataFrame, threshold: float, classify: Classifier) -> CacheDecisions:
    """Decide every row like `decide`, with a classifier whose ``value`` is null for an unclear reply.

    Only clear answers join the cache.  A row without a hit whose reply is
    unclear stays undecided: ``feature_value`` and ``similarity_score`` are
    null.  Rows with the same text and prompt are one question, which is
    asked once in a run.

    A group of equal word-count vectors is open while it has questions that
    may still be asked.  In each round, the groups whose next question comes
    before those of all similar open groups ask it.  A clear answer covers
    the group and all similar ones from then on; after an unclear one, the
    group goes on to its next questions, twice as many each time, so that a
    group of many unclear questions needs few rounds.  A few questions are
    thereby asked that an earlier answer of the same batch would have covered;
    their replies are ignored.
    """
    rows, groups, stored, pairs = _compared(rows, entries, threshold)
    place = Window.partitionBy("_gid").orderBy("arrival")
    questions = rows.groupBy("_gid", "text", "prompt").agg(F.min("arrival").alias("arrival")) \
        .join(stored.select(F.col("tid").alias("_gid")), "_gid", "left_anti") \
        .withColumn("_place", F.row_number().over(place)).checkpoint(eager=True)
    near = pairs.select(F.col("a").alias("_gid"), F.col("b").alias("_other"))
    found, rounds = [], 0
    while not questions.isEmpty():
        rounds += 1
        heads = questions.groupBy("_gid").agg(F.min("arrival").alias("_head"), F.min("_place").alias("_first")).checkpoint(eager=True)
        others = heads.select(F.col("_gid").alias("_other"), F.col("_head").alias("_other_head"))
        until = near.join(others, "_other").groupBy("_gid").agg(F.min("_other_head").alias("_until"))
        certain = (questions.join(heads, "_gid").join(until, "_gid", "left")
                   .where((F.col("_place") < 2 * F.col("_first")) & (F.col("_until").isNull() | (F.col("arrival") < F.col("_until")))))
        replies = classify(certain.select("_gid", "text", "arrival", "prompt")).select(
            "_gid", "text", "arrival", F.col("value").cast("boolean").alias("value")).checkpoint(eager=True)
        clear = replies.where(F.col("value").isNotNull()).groupBy("_gid").agg(
            F.min_by(F.struct("text", "arrival", "value"), "arrival").alias("_entry")).select("_gid", "_entry.*")
        found.append(clear.select(F.col("_gid").alias("tid"), "text", F.col("arrival").alias("first_arrival"), "value"))
        covered = clear.select("_gid").unionByName(
            near.join(clear.select("_gid"), "_gid", "left_semi").select(F.col("_other").alias("_gid")))
        questions = (questions.join(covered, "_gid", "left_anti").join(replies.select("_gid", "arrival"), ["_gid", "arrival"], "left_anti")
                     .checkpoint(eager=True))
    misses = rows.sparkSession.createDataFrame([], "tid string, text string, first_arrival long, value boolean")
    for part in found:
        misses = misses.unionByName(part)
    misses = misses.checkpoint(eager=True)
    return CacheDecisions(decisions=_row_decisions(rows, stored, pairs, misses), misses=misses, rounds=rounds)


def _compared(rows: DataFrame, entries: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The rows with their groups, the groups, the best stored entry of each, and all similar pairs of groups and entries."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("_gid", vector_key(F.col("text")))
    entries = entries.select("entry_id", "value", "created_at", vector_key(F.col("text")).alias("_gid"),
                             "text")
    groups = row_groups(rows).checkpoint(eager=True)
    universe = (groups.select("_gid", "text", F.lit(True).alias("left"), F.lit(True).alias("right"))
                .unionByName(entries.select("_gid", "text", F.lit(False).alias("left"),
                                            F.lit(True).alias("right")))
                .groupBy("_gid").agg(F.first("text").alias("text"), F.max("left").alias("left"),
                                     F.max("right").alias("right"))
                .withColumnRenamed("_gid", "tid"))
    pairs = similarity_join(universe, threshold).checkpoint(eager=True)
    entries_only = entries.drop("text").withColumnRenamed("_gid", "_tid")
    stored = best_stored_entries(groups.withColumnRenamed("_gid", "_tid"), entries_only, pairs) \
        .checkpoint(eager=True)
    return rows, groups, stored, pairs


def _row_decisions(rows: DataFrame, stored: DataFrame, pairs: DataFrame, misses: DataFrame) -> DataFrame:
    """Each row's decision, given the stored entry of its group and the misses that joined the cache."""
    # Candidate entries per group, in arrival order: the best stored entry first,
    # then each similar (or the same) missed group at its arrival.
    miss_ref = misses.select(F.col("tid").alias("b"), F.col("first_arrival").alias("start"),
                             "value", F.col("tid").alias("entry_ref"))
    similar_misses = pairs.join(miss_ref, "b").select(
        F.col("a").alias("tid"), "start", "value", "similarity", "entry_ref")
    own_misses = miss_ref.select(F.col("b").alias("tid"), "start", "value",
                                 F.lit(1.0).alias("similarity"), "entry_ref")
    stored_events = stored.select("tid", F.lit(-1).cast("long").alias("start"), "value",
                                  "similarity", F.col("entry_id").alias("entry_ref"))
    events = stored_events.unionByName(similar_misses).unionByName(own_misses)
    by_group = Window.partitionBy("tid").orderBy("start")
    previous_best = F.max("similarity").over(by_group.rowsBetween(Window.unboundedPreceding, -1))
    records = events.withColumn("_prev", previous_best) \
        .where(F.col("_prev").isNull() | (F.col("similarity") > F.col("_prev")))
    segments = records.withColumn("end", F.lead("start").over(by_group)).select(
        F.col("tid").alias("_seg_gid"), "start", "end", F.col("value").alias("_seg_value"),
        F.col("similarity").alias("_seg_similarity"), F.col("entry_ref").alias("_seg_ref"))

    matched = rows.join(
        segments,
        (rows["_gid"] == segments["_seg_gid"]) & (segments["start"] < rows["arrival"])
        & (segments["end"].isNull() | (rows["arrival"] <= segments["end"])),
        "left")
    own = misses.select(F.col("tid").alias("_miss_gid"), F.col("first_arrival").alias("_miss_arrival"),
                        F.col("value").alias("_miss_value"))
    matched = matched.join(own, (matched["_gid"] == own["_miss_gid"])
                           & (matched["arrival"] == own["_miss_arrival"]), "left")
    is_hit = F.col("_seg_gid").isNotNull()
    return matched.select(
        *[F.col(c) for c in rows.columns if c != "_gid"],
        F.when(is_hit, F.col("_seg_value")).otherwise(F.col("_miss_value")).alias("feature_value"),
        is_hit.alias("is_cache_hit"),
        F.when(is_hit, F.col("_seg_similarity")).when(F.col("_miss_gid").isNotNull(), F.lit(1.0)).alias("similarity_score"),
        F.when(is_hit, F.col("_seg_ref")).when(F.col("_miss_gid").isNotNull(), F.col("_gid")).alias("entry_ref"))
