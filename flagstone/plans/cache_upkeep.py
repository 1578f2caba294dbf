"""Upkeep of the semantic cache after its flags or their questions changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.functions import text as TX
from flagstone.operators import flags as FL
from flagstone.operators.classifiers import keyword_classifier
from flagstone.sources.tables import materialize, switch_table


def _per_flag(flags: Sequence[FL.FlagConfig], value: Callable[[FL.FlagConfig], Column]) -> Column:
    out = F.lit(None)
    for f in flags:
        out = F.when(F.col("flag") == f.flag, value(f)).otherwise(out)
    return out


def prompt_of_text(flag: FL.FlagConfig) -> Column:
    """The flag's question about a stored ``feature_text``, with the values read back out of it."""
    return TX.fill_template(flag.prompt_template,
                            lambda name: TX.field_of_text(F.col("feature_text"), name, flag.relevant_fields))


def rebuilt_entries(cache: DataFrame, flags: Sequence[FL.FlagConfig],
                    classify: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One entry per configured flag and distinct text, under the flag's present version.

    Each entry is the earliest of its flag and text (creation, then id).  Its
    answer stays if the entries of the present version agree on one; otherwise
    the classifier is asked once, and ``reasked`` is true.  Entries of other
    flags are left out, and so are those whose new reply is null (unclear):
    their texts are asked about again when they next turn up.

    Copies of a text are reduced within each task first, so a text stored very
    often doesn't fill one task.  The result is materialized.
    """
    configured = [f for f in flags if f.relevant_fields is not None and f.prompt_template is not None]
    wanted = cache.where(F.col("flag").isin([f.flag for f in configured]))
    version = _per_flag(configured, lambda f: F.lit(f.config_version)).cast("int")
    valid = F.col("config_version") == version
    row = F.struct(*[F.col(c) for c in cache.columns if c not in ("flag", "feature_text")])
    pairs = wanted.groupBy("flag", "feature_text").agg(
        F.min_by(row, F.struct("created_at", "entry_id")).alias("_first"),
        F.count_if(valid & F.col("feature_value")).alias("_yes"), F.count_if(valid & ~F.col("feature_value")).alias("_no"),
        F.count_if(valid & F.col("feature_value").isNull()).alias("_open"))
    agreed = (F.col("_open") == 0) & ((F.col("_yes") > 0) != (F.col("_no") > 0))
    settled = materialize(pairs.select("flag", "feature_text", "_first", (F.col("_yes") > 0).alias("_yes"), agreed.alias("_agreed")))
    prompt = _per_flag(configured, prompt_of_text).cast("string")
    questions = settled.where(~F.col("_agreed")).select("flag", "feature_text", "_first", prompt.alias("prompt"))
    answers = (classify or keyword_classifier())(questions)

    def entries(frame: DataFrame, value: str, reasked: bool) -> DataFrame:
        new = {"flag": F.col("flag"), "feature_text": F.col("feature_text"), "config_version": version,
               "feature_value": F.col(value).cast("boolean")}
        return frame.select(*[new.get(c, F.col(f"_first.{c}")).alias(c) for c in cache.columns], F.lit(reasked).alias("reasked"))

    kept = entries(settled.where("_agreed"), "_yes", False)
    return materialize(kept.unionByName(entries(answers, "value", True).where(F.col("feature_value").isNotNull())))


def rebuild_cache(spark: SparkSession, table: str, flag_config: DataFrame, path: str,
                  classify: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Bring a stored cache in line with the flag configuration, and return its entries with ``reasked``.

    ``table`` is the catalog table of the cache; its new rows go to the new
    folder ``path`` (see `switch_table`).  Run it while no tagging run adds
    entries.  A second rebuild asks nothing and keeps every entry.
    """
    result = rebuilt_entries(spark.table(table), FL.load_flags(flag_config), classify)
    switch_table(result, table, path)
    return result
