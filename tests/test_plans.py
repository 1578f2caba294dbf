"""Plan shape: filters reach the Parquet scan, unused columns are not read, no single-task window."""

import re

from flagstone.plans import listings as L


def physical(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_current_listings_pushes_feed_and_cutoff(spark, sf001):
    plan = physical(L.current_listings(spark, sf001))
    assert "EqualTo(lp_provider_id,mls-harbor)" in plan
    assert "GreaterThan(event_modification_timestamp" in plan
    assert "city" not in plan and "list_price" not in plan


def test_current_listings_leave_scanned_rows_unsorted(spark, sf001):
    plan = physical(L.current_listings_all_feeds(spark, sf001))
    assert re.search(r"\) HashAggregate\n.*\nKeys \[2\]: \[lp_provider_id#\d+, lp_listing_id#", plan)
    assert not re.search(r"\) SortAggregate\n.*\nKeys .*lp_listing_id#", plan)  # it would hold all rows of a task
    assert "SortMergeJoin" not in plan


def test_keep_last_has_no_unpartitioned_window(spark, sf001):
    plan = physical(L.dedup_keep_last(spark, sf001))
    assert "SinglePartition" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan


def test_lookup_uses_in_filter(spark, sf001):
    plan = physical(L.lookup_listings(spark, sf001))
    assert "In(listing_id" in plan


def test_listing_changes_shuffles_whole_rows_once(spark, sf001):
    plan = physical(L.listing_changes(spark, sf001))
    assert "partial_first(" not in plan  # copies are found where versions are compared
    assert len([part for part in plan.split("\n\n") if ") Exchange\n" in part and "_new#" in part]) == 1
