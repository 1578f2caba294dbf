"""Flag configuration: the yes/no questions asked about listings.

A flag names its relevant fields (the listing columns the question reads), a
similarity threshold for reusing earlier answers, and a prompt template with
``{column}`` placeholders.  The configuration is a handful of rows read once
on the driver to build column expressions; listing data never goes there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.functions.text import template_fields


@dataclass(frozen=True)
class FlagConfig:
    flag: str
    relevant_fields: tuple[str, ...] | None
    similarity_threshold: float | None
    prompt_template: str | None
    enabled: bool
    declared_order: int
    config_version: int

    @property
    def configured(self) -> bool:
        return (self.relevant_fields is not None and self.prompt_template is not None
                and self.similarity_threshold is not None)


def load_flags(flag_config: DataFrame) -> list[FlagConfig]:
    """All flags of a flag-config table, ordered by ``declared_order``."""
    rows = flag_config.orderBy("declared_order", "flag").collect()
    flags = []
    for r in rows:
        fields = tuple(r["relevant_fields"]) if r["relevant_fields"] is not None else None
        flags.append(FlagConfig(
            flag=r["flag"], relevant_fields=fields,
            similarity_threshold=r["similarity_threshold"],
            prompt_template=r["prompt_template"], enabled=bool(r["enabled"]),
            declared_order=int(r["declared_order"]), config_version=int(r["config_version"])))
    return flags


def enabled_flags(flags: Sequence[FlagConfig]) -> list[FlagConfig]:
    return [f for f in flags if f.enabled]


def config_problems(flag: FlagConfig, log_columns: Sequence[str]) -> list[str]:
    """Reasons a flag cannot drive tagging, alphabetically; empty when usable."""
    problems = set()
    if not flag.configured:
        problems.add("unconfigured")
    columns = set(log_columns)
    if flag.relevant_fields is not None and any(f not in columns for f in flag.relevant_fields):
        problems.add("unknown_field")
    if flag.prompt_template is not None:
        relevant = set(flag.relevant_fields or ())
        if any(name not in relevant for name in template_fields(flag.prompt_template)):
            problems.add("foreign_placeholder")
    threshold = flag.similarity_threshold
    if threshold is not None and not (0.0 < threshold <= 1.0):
        problems.add("threshold_range")
    return sorted(problems)


def validate_flag_config(flag_config: DataFrame, log_columns: Sequence[str]) -> DataFrame:
    """One row per flag with the list of problems (empty when usable)."""
    spark = flag_config.sparkSession
    rows = [(f.flag, f.enabled, config_problems(f, log_columns)) for f in load_flags(flag_config)]
    return spark.createDataFrame(rows, "flag string, enabled boolean, problems array<string>")


def stale_cache_entries(cache: DataFrame, flag_config: DataFrame) -> DataFrame:
    """Cache entries whose flag is unconfigured or whose config version changed."""
    configured = (flag_config.where(F.col("relevant_fields").isNotNull())
                  .select(F.col("flag"), F.col("config_version").alias("_current_version")))
    joined = cache.join(F.broadcast(configured), "flag", "left")
    reason = (F.when(F.col("_current_version").isNull(), F.lit("unknown_flag"))
              .when(F.col("config_version") != F.col("_current_version"), F.lit("old_version")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("entry_id", "flag", "reason"))
