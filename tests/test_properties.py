"""Invariants of routing over random dirty feeds."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saleswright.operators import cleaning
from saleswright.schemas import DUPLICATE_KEY

from .feeds import feed_from_rows

# Made-up dirty values of each source column, including blanks and junk.
INVOICES = st.sampled_from(["1001", " 1001 ", "c1002", "C1002", "", None, "1003"])
CODES = st.sampled_from(["A1", "a1", " A1", "B2", "", None])
DESCRIPTIONS = st.sampled_from(["mug", " MUG ", "straße", None, "  ", "lamp\tbig"])
QUANTITIES = st.sampled_from(["1", "2", "2.0", "-1", "0", "abc", "1e2", None, "99999999999"])
DATES = st.sampled_from(["2011-01-02 09:00:00", "2011-1-2 9:00:00", "2011-02-30 10:00:00", "1/2/2011 9:00", None])
PRICES = st.sampled_from(["2.5", "2.50", "0", "-1", "n/a", "1,000.00", None])
CUSTOMERS = st.sampled_from(["10.0", "10", "1e1", "", None, "abc"])
COUNTRIES = st.sampled_from(["France", " France", "france", "", None])
ROWS = st.lists(
    st.tuples(INVOICES, CODES, DESCRIPTIONS, QUANTITIES, DATES, PRICES, CUSTOMERS, COUNTRIES).map(list),
    min_size=0,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=6))
def test_routing_invariants(spark, rows, parts):
    feed = feed_from_rows(spark, rows).repartition(parts)
    routed = cleaning.route(cleaning.typed_sales(feed)).collect()
    assert len(routed) == len(rows)
    assert sorted(r["source_row_number"] for r in routed) == list(range(1, len(rows) + 1))

    valid = [r for r in routed if r["layer"] == cleaning.LAYER_VALID]
    keys = [tuple(r[k] for k in DUPLICATE_KEY) for r in valid]
    assert len(keys) == len(set(keys)), "two first copies of one group"
    for r in routed:
        if r["layer"] == cleaning.LAYER_DUPLICATE:
            key = tuple(r[k] for k in DUPLICATE_KEY)
            first = next(v for v in valid if tuple(v[k] for k in DUPLICATE_KEY) == key)
            assert first["source_row_number"] < r["source_row_number"]
        assert (r["layer"] == cleaning.LAYER_INVALID) == (r["rejection_reason"] != "")

    again = cleaning.route(cleaning.typed_sales(feed_from_rows(spark, rows).coalesce(1)))
    assert sorted((r["source_row_number"], r["layer"]) for r in again.collect()) == sorted(
        (r["source_row_number"], r["layer"]) for r in routed
    )
