"""Changes from version to version against a plain loop over the whole log."""

import itertools
import math

import pytest

from flagstone.operators import history
from flagstone.operators.history import DELIVERY_COLUMNS
from flagstone.plans.listings import listing_changes, listing_log


def plain_changes(rows, columns):
    clean = lambda v: None if isinstance(v, float) and math.isnan(v) else v
    by_id = {r.change_id: {c: clean(r[c]) for c in columns} for r in rows if r.lp_provider_id is not None and r.lp_listing_id is not None}
    key = lambda r: (r["lp_provider_id"], r["lp_listing_id"])
    age = lambda r: (r["event_modification_timestamp"], r["lp_processed_timestamp"] is None,
                     r["lp_processed_timestamp"] or r["event_modification_timestamp"], r["change_id"])
    for (feed, listing), versions in itertools.groupby(sorted(by_id.values(), key=lambda r: (key(r), age(r))), key):
        old = None
        for new in versions:
            if old is None:
                yield new["change_id"], (feed, listing, None, None, None, None, None)
            else:
                changed = [c for c in columns if c not in DELIVERY_COLUMNS and new[c] != old[c]]
                prices = new["list_price"], old["list_price"]
                price = None if any(p is None or p < 0 for p in prices) else prices[0] - prices[1]
                had, has = [{x for c in columns if c.endswith("_features") for x in v[c] or [] if x is not None} for v in (old, new)]
                by_bytes = lambda found: sorted(found, key=lambda x: x.encode())
                if changed:
                    yield new["change_id"], (feed, listing, old["change_id"], changed, price, by_bytes(has - had), by_bytes(had - has))
            old = new


@pytest.mark.parametrize("many", [history.MANY_VERSIONS, 2])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_a_plain_loop(spark, data_root, folder, many, monkeypatch):
    monkeypatch.setattr(history, "MANY_VERSIONS", many)
    log = listing_log(spark, f"{data_root}/{folder}")
    got = [tuple(r) for r in listing_changes(spark, f"{data_root}/{folder}").collect()]
    assert len({r[0] for r in got}) == len(got) > 0
    assert {r[0]: r[1:] for r in got} == dict(plain_changes(log.collect(), log.columns))
