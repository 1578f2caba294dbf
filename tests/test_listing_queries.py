"""Version selection and listing reports against independent SQL, plus edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from flagstone.operators import versions as V
from flagstone.plans import keyword_tagging as K, listings as L, storage as S, texts as X
from flagstone.sources.listing_log import scan_listing_log

CHECKS = [
    (L.max_version, L.MAX_VERSION_SQL), (L.latest_versions, L.LATEST_VERSIONS_SQL),
    (L.filter_feed, L.FILTER_FEED_SQL), (L.filter_any_nonempty, L.FILTER_ANY_NONEMPTY_SQL),
    (L.current_listings, L.CURRENT_LISTINGS_SQL),
    (L.current_listings_all_feeds, L.CURRENT_LISTINGS_ALL_FEEDS_SQL),
    (L.dedup_keep_last, L.DEDUP_KEEP_LAST_SQL), (L.lookup_listings, L.LOOKUP_LISTINGS_SQL),
    (L.arrival_order, L.ARRIVAL_ORDER_SQL), (L.page, L.PAGE_SQL),
    (L.late_versions, L.LATE_VERSIONS_SQL), (L.feed_summary, L.FEED_SUMMARY_SQL),
    (L.validate_listing_log, L.VALIDATE_LISTING_LOG_SQL),
    (X.feature_text, X.FEATURE_TEXT_SQL), (X.listing_text, X.LISTING_TEXT_SQL),
    (X.parse_boolean, X.PARSE_BOOLEAN_SQL), (X.split_object_path, X.SPLIT_OBJECT_PATH_SQL),
    (X.distinct_feature_texts, X.DISTINCT_FEATURE_TEXTS_SQL),
    (X.stale_cache_entries, X.STALE_CACHE_ENTRIES_SQL),
    (K.tag_listings_keywords, K.TAG_LISTINGS_KEYWORDS_SQL),
    (S.table_size_report, S.TABLE_SIZE_REPORT_SQL), (S.table_size_totals, S.TABLE_SIZE_TOTALS_SQL),
    (S.files_exist, S.FILES_EXIST_SQL),
    (L.feed_lag_report, L.FEED_LAG_REPORT_SQL), (X.cache_duplicates, X.CACHE_DUPLICATES_SQL),
    (K.tag_changes, K.TAG_CHANGES_SQL), (K.tag_trend, K.TAG_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    con = oracle.duckdb_views(data_dir)
    assert oracle.assert_same(query(spark, data_dir), con, sql, digits=6) >= 0


def version_rows(spark):
    """The version edge cases: ties, closed latest versions, nulls, shared property ids."""
    rows = [
        # change_id, provider, lp_listing_id, listing_id, status, day, hour, security_features
        (1, "f", "A", "a", "ACTIVE", 11, 1, ["Doorman 24/7"]),
        (2, "f", "A", "a", "ACTIVE", 12, 1, ["Gated"]),
        (3, "f", "B", "b", "ACTIVE", 11, 1, ["Gated"]),
        (4, "f", "B", "b", "CLOSED", 12, 1, ["Gated"]),
        (5, "f", "C", "c", "ACTIVE", 10, 1, ["Gated"]),
        (6, "f", "D", "d", "ACTIVE", 11, 1, ["Gated"]),
        (7, "f", "D", "d", "ACTIVE", 12, 1, []),
        (8, "f", "E", "e", "ACTIVE", 12, 1, ["Gated"]),
        (9, "f", "E", "e", "CLOSED", 12, 2, ["Gated"]),
        (10, "f", "F", "x", "ACTIVE", 12, None, ["Full-Time Concierge"]),
        (11, "f", "F", "x", "ACTIVE", 12, 2, ["Gated"]),
        (12, "f", "G", "g", "ACTIVE", 11, 1, ["Gated"]),
        (13, "f", "H", "g", "ACTIVE", 12, 1, ["24/7 Gym"]),
        (14, "other", "I", "i", "ACTIVE", 12, 1, ["Gated"]),
        (15, "f", None, "j", "ACTIVE", 12, 1, ["Gated"]),
        (16, "f", "A", "a", "ACTIVE", 12, 1, ["Gated"]),
        (2, "f", "A", "a", "ACTIVE", 12, 1, ["Gated"]),
    ]
    data = [(cid, p, k, lid, st, dt.datetime(2024, 4, day), None if hour is None else
             dt.datetime(2024, 4, day, hour), None, None, None, None, None, sec, None)
            for cid, p, k, lid, st, day, hour, sec in rows]
    schema = ("change_id long, lp_provider_id string, lp_listing_id string, listing_id string, "
              "lp_listing_status string, event_modification_timestamp timestamp_ntz, "
              "lp_processed_timestamp timestamp_ntz, interior_features array<string>, "
              "exterior_features array<string>, lot_features array<string>, "
              "community_features array<string>, pool_features array<string>, "
              "security_features array<string>, building_features array<string>")
    return spark.createDataFrame(data, schema)


def test_current_listing_rules(spark):
    log = version_rows(spark)
    kept = {r.change_id for r in V.current_listings(log, dt.datetime(2024, 4, 10), feed="f").collect()}
    # 16 ties with 2 (same key and times) and wins on change id; 9 is a closed row tied with an
    # active one; 10 has a null processing time; 13 is the later key of property g.
    assert kept == {16, 9, 10, 13}


def test_qualifying_keys_have_no_fallback(spark):
    keys = {r.lp_listing_id for r in V.qualifying_keys(version_rows(spark), dt.datetime(2024, 4, 10), "f").collect()}
    assert keys == {"A", "D", "E", "F", "G", "H"}


def test_keep_last_prefers_null_processing_time(spark):
    log = version_rows(spark).where(F.col("lp_listing_id") == "F")
    (row,) = V.keep_last(log).collect()
    assert row.change_id == 10


def test_late_versions_small_blocks(spark):
    log = version_rows(spark)
    late = {r.change_id for r in V.late_versions(log, block_size=2).collect()}
    full = {r.change_id for r in V.late_versions(log).collect()}
    assert late == full


def test_cutoff_is_exclusive(spark):
    log = version_rows(spark).where(F.col("lp_listing_id") == "C")
    assert V.current_listings(log, dt.datetime(2024, 4, 10), feed="f").count() == 0
    assert V.current_listings(log, dt.datetime(2024, 4, 9), feed="f").count() == 1


def test_scan_drops_deny_list_and_rejects_type_drift(spark, sf001, tmp_path):
    from flagstone.sources.listing_log import SchemaMismatch, scan_listing_log
    scan = scan_listing_log(spark, f"{sf001}/listing_versions.parquet")
    assert "community_features" not in scan.columns and "close_date" not in scan.columns
    assert dict(scan.dtypes)["event_modification_timestamp"] == "timestamp_ntz"
    bad = str(tmp_path / "bad.parquet")
    spark.read.parquet(f"{sf001}/listing_versions.parquet").withColumn(
        "bedrooms", F.col("bedrooms").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        scan_listing_log(spark, bad)


def test_page_positions_are_dense(spark, sf001):
    pages = [L.page(spark, sf001, page_number=p, page_size=100).collect() for p in range(8)]
    positions = [r.position for page in pages for r in page]
    total = L.current_listings(spark, sf001).count()
    assert sorted(positions) == list(range(1, total + 1))


def test_lookup_long_list_and_frame(spark, sf001):
    log = spark.read.parquet(f"{sf001}/listing_versions.parquet")
    ids = [f"L-{i:010d}" for i in range(3000)]
    short = V.lookup_listings(log, "mls-harbor", ids[:500]).count() + \
        V.lookup_listings(log, "mls-harbor", ids[500:]).count()
    assert V.lookup_listings(log, "mls-harbor", ids).count() == short
    frame = spark.createDataFrame([(i,) for i in ids], "listing_id string")
    assert V.lookup_listings(log, "mls-harbor", frame).count() == short


def test_same_rows_in_every_session_time_zone(spark, sf0001):
    zone, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.append([sorted(map(str, query(spark, sf0001).select(F.to_json(F.struct("*"))).collect()))
                         for query in (L.filter_feed, L.current_listings, L.feed_lag_report)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1] == seen[2] and all(seen[0])


def test_one_file_with_other_types_is_an_error(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/listing_versions.parquet").limit(5)
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    log.withColumn("change_id", F.col("change_id").cast("int")).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    with pytest.raises(Exception, match="(?i)merge|mismatch"):
        scan_listing_log(spark, str(tmp_path / "log")).count()
