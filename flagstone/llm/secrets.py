"""Credentials in documents, and which of them look live by how many owners share them.

Everything here is built-in column functions.  Assignments, access keys and
long hexadecimal strings are always reported.  Other long strings are
candidates if they look random, which words, dates, UUIDs and the paths, slugs
and file names made of them don't: a value that COPIED_OWNERS independent owners have is a widely
copied example, any other is reported as ``owned``.  Owners are independent if
they have the value in different documents; mirrors of one document, also
slightly edited ones, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import store_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order that breaks ties of equal starts: pattern, group with the value, its least length.
KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "owned": (r"(?<![A-Za-z0-9+/_-])(?<!;base64,)(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+", 0, 20),
}
#: From so many independent owners on, a value is a widely copied example and not a live credential.
COPIED_OWNERS = 10
#: Minimum hashes of a document's word pairs; near-equal documents share most of them.
SKETCH = 4
#: Parts of a long string that say nothing for a credential: UUIDs, words, dates, and plain pieces between separators.
PLAIN = (r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])|[A-Z]?[a-z]{4,}|[0-9]{5,}"
         r"|(?<![A-Za-z0-9])(?:[0-9]+|[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z0-9])|[+/_-]")
#: Longer strings are encoded files, such as images, and no credentials.
LONGEST = 512
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value_start:int,hash:string>>"


def looks_random(value: Column) -> Column:
    """Is half of the value, or 20 characters of it, neither plain nor of few different signs?"""
    rest = F.regexp_replace(value, PLAIN, "")
    return (F.length(rest) >= F.least(F.lit(20), F.length(value) / 2)) & (F.size(F.array_distinct(F.split(rest, ""))) >= 8)


def places(text: Column, kind: str) -> Column:
    """Spans of one kind by start, in code points, end exclusive, with the hash of the value."""
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), (end - F.length(value)).alias("value_start"), F.sha2(value, 256).alias("hash"))
        fits = F.length(value) >= least
        kept = F.when(fits & (F.length(value) <= LONGEST) & looks_random(value) if kind == "owned" else fits, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    pairs = F.filter(F.arrays_zip(found.alias("match"), gaps.alias("gap")), lambda p: p["match"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(pairs, begin, step)["spans"]).otherwise(F.array().cast(SPAN))


def sketch(text: Column) -> Column:
    """SKETCH minimum hashes of the pairs of neighbouring words."""
    words = F.split(F.lower(text), r"\s+")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    least = F.transform(pairs, lambda h: F.struct(*(F.xxhash64(h, F.lit(k)).alias(f"h{k}") for k in range(SKETCH))))
    return F.array(*(F.array_min(least[f"h{k}"]) for k in range(SKETCH)))


def independent_owners(spans: DataFrame) -> DataFrame:
    """``hash, independent``: owners of each value, those with near-equal documents counted once.

    Each owner stands with one document.  The lowest count over the minimum
    hashes holds, so that in doubt a value is live.
    """
    each = spans.select("hash", "owner", F.posexplode("sketch").alias("k", "least"))
    return (each.groupBy("hash", "owner", "k").agg(F.min("least").alias("least"))
            .select("hash", "k", "least").distinct()
            .groupBy("hash", "k").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("hash").agg(F.min("n").alias("independent")))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Secrets of each document: ``doc_id, text_hash, spans`` sorted by start, then kind.

    A span has ``kind, start, end, value_start, owners, repositories``: how
    many distinct owners and repositories have the same value.  Null texts
    have no spans, null owners count as one owner, repeated rows stay, and
    other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(owner).alias("owner"),
                       F.col(repository).alias("repository"), text.alias("text"),
                       *(places(text, kind).alias(kind) for kind in KINDS))
    certain = F.concat("assign", "access", "hex")
    more = F.filter("owned", lambda x: ~F.exists(certain, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    rows = store_table(base.select("doc_id", "text_hash", "owner", "repository", F.concat(certain, more).alias("spans"),
                                   F.when(F.size("owned") > 0, sketch(F.col("text"))).alias("sketch"))
                       .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    shared = (spans.select("span.hash", "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    copied = independent_owners(rows.select("owner", "sketch", F.explode(F.filter("spans", lambda x: x["kind"] == "owned")).alias("span"))
                                .select("span.hash", "owner", "sketch")).where(F.col("independent") >= COPIED_OWNERS)
    judged = spans.select("row", "span.*").join(shared, "hash").join(
        copied.select("hash", F.lit("owned").alias("kind")), ["hash", "kind"], "left_anti")
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "rank", "end", "kind", "value_start", "owners", "repositories"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return rows.drop("spans", "sketch").join(listed, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "<secret>", **columns: str) -> DataFrame:
    """The documents with each secret's value replaced by ``mask``; all columns and rows stay.

    ``n_chars``, if there, follows the new text.  Only documents with a
    candidate are shuffled.
    """
    candidate = F.coalesce(F.col("text").rlike("|".join(f"(?:{p})" for p, _, _ in KINDS.values())), F.lit(False))
    marked, clean = docs.where(candidate), docs.where(~candidate)
    found = find_secrets(marked, **columns).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()

    def step(state: Column, span: Column) -> Column:
        fresh = span["end"] > state["at"]
        start = F.greatest(span["value_start"], state["at"])
        piece = F.when(span["value_start"] >= state["at"], F.lit(mask)).otherwise("")
        return F.struct(
            F.when(fresh, F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, start - state["at"]), piece))
            .otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    done = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                       lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    masked = marked.join(found, F.col("doc_id").eqNullSafe(F.col("_id"))
                         & (F.xxhash64("text") == F.col("_hash"))).withColumn("text", done)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(masked.select(docs.columns))
