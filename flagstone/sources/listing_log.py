"""The listing change log: declared schema, strict reading and the tagging scan.

The log holds one row per delivered listing version.  Reading it with a
declared schema keeps type drift in a feed from turning into silent casts, and
the tagging scan drops the columns the tagging job does not expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_ARRAY = T.ArrayType(T.StringType(), True)

LISTING_LOG_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("lp_provider_id", T.StringType(), True),
    T.StructField("listing_id", T.StringType(), True),
    T.StructField("lp_listing_id", T.StringType(), True),
    T.StructField("lp_listing_status", T.StringType(), True),
    T.StructField("event_modification_timestamp", T.TimestampNTZType(), True),
    T.StructField("lp_processed_timestamp", T.TimestampNTZType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("list_price", T.DoubleType(), True),
    T.StructField("lp_price_sqft", T.DoubleType(), True),
    T.StructField("bedrooms", T.IntegerType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("close_date", T.TimestampNTZType(), True),
    T.StructField("pet_policy", T.StringType(), True),
    T.StructField("rules_and_regulations", T.StringType(), True),
    T.StructField("interior_features", FEATURE_ARRAY, True),
    T.StructField("exterior_features", FEATURE_ARRAY, True),
    T.StructField("lot_features", FEATURE_ARRAY, True),
    T.StructField("community_features", FEATURE_ARRAY, True),
    T.StructField("pool_features", FEATURE_ARRAY, True),
    T.StructField("security_features", FEATURE_ARRAY, True),
    T.StructField("building_features", FEATURE_ARRAY, True),
    T.StructField("kitchen_features", FEATURE_ARRAY, True),
])

# Catalog columns the tagging scan skips as unexpected fields (29 names).
UNEXPECTED_FIELDS = (
    "lp_price_sqft", "event_type", "media", "property_subtype", "lp_photos",
    "community_features", "association_amenities", "close_date", "frontage_type",
    "green_energy_generation", "land_lease_expiration_date", "levels",
    "off_market_date", "property_condition", "roof", "sewer", "utilities",
    "water_source", "waterfront_features", "withdrawn_date", "listing_terms",
    "green_building_verification_type", "lock_box_type", "showing_requirements",
    "current_financing", "disclosures", "lot_size_square_acres",
    "lp_property_local_timezone_offset", "lp_property_local_timezone_abbreviation",
)


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return type(stored) is type(declared)


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is stored with another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is not None and not _same_type(found, field.dataType):
            problems.append(f"{field.name}: stored {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("listing log type mismatch: " + "; ".join(problems))


def read_listing_log(spark: SparkSession, path: str,
                     schema: T.StructType = LISTING_LOG_SCHEMA) -> DataFrame:
    """Read the change log at ``path`` with the declared schema.

    The stored schema is checked against the declared one from file metadata
    of every file (no data is read); a differing type fails instead of being cast.
    """
    check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def project_for_tagging(log: DataFrame, skip: tuple[str, ...] = UNEXPECTED_FIELDS) -> DataFrame:
    """Keep the log's columns in stored order, minus the skipped names.

    Timestamp columns are carried as ``timestamp_ntz`` wall-clock values; a
    zoned timestamp column is converted without a time-zone shift.
    """
    cols = []
    for field in log.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.TimestampType):
            cols.append(log[field.name].cast(T.TimestampNTZType()).alias(field.name))
        else:
            cols.append(log[field.name])
    return log.select(*cols)


def scan_listing_log(spark: SparkSession, path: str) -> DataFrame:
    """The tagging scan: strict read with the declared schema, then projection."""
    return project_for_tagging(read_listing_log(spark, path))
