"""Period counts, matched returns, baskets and seasons against plain Python on made-up lines."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from saleswright.operators import periods
from saleswright.operators.baskets import bought_together
from saleswright.operators.cleaning import flag_outliers, outlier_thresholds
from saleswright.operators.returns import match_returns
from saleswright.operators.seasons import seasonal_outliers
from saleswright.schemas import TYPED_DDL

FACT = "invoice_key long, customer_key long, invoice_ts timestamp_ntz, transaction_type string, line_amount decimal(18,4), partition_year long"
CUSTOMERS = "customer_key long, country string"


def line(row, invoice, stock, quantity, ts, price="1.00", customer=1, kind=None):
    kind = kind or ("RETURN" if quantity < 0 else "SALE")
    price = Decimal(price)
    return (row, invoice, stock, None, quantity, ts, price, customer, "France", kind, price * quantity)


def some_lines(count, seed):
    """Made-up lines with few products, customers and times, so that ties and empty stacks occur."""
    rng = random.Random(seed)
    lines = []
    for row in rng.sample(range(1, 10 * count), count):
        ts = datetime(2010, 12, 1) + timedelta(days=rng.randrange(400), hours=rng.randrange(2))
        quantity = rng.choice([1, 2, 3, 5, 8, 200, -1, -2, -4])
        price = rng.choice(["1.00", "2.50", "2.55", "90.00"])
        lines.append(line(row, f"i{rng.randrange(count // 4)}", f"s{int(rng.random() ** 2 * 9)}", quantity, ts, price, rng.choice([None, 1, 1, 2, 3])))
    return lines


# ------------------------------------------------------------ periods


def fact_rows(seed, count=400):
    rng = random.Random(seed)
    keys = [1, 2, 32_768, 32_769, 70_000]
    rows = []
    for _ in range(count):
        ts = datetime(rng.choice([2010, 2011]), rng.choice([1, 3, 4, 12]), rng.choice([1, 28]), 23, 59)
        amount = Decimal(rng.randrange(1, 999)) / 100
        kind = rng.choice(["SALE", "SALE", "RETURN"])
        rows.append((rng.choice(keys) + rng.randrange(20), rng.choice([0, 1, 2, 3, 40_000]), ts, kind, -amount if kind == "RETURN" else amount, ts.year))
    return rows


def plain_rollup(rows, country_of):
    groups = defaultdict(list)
    for invoice, customer, ts, kind, amount, _ in rows:
        d = ts.date()
        starts = {"day": d, "month": d.replace(day=1), "quarter": date(d.year, (d.month - 1) // 3 * 3 + 1, 1), "year": date(d.year, 1, 1), "all": None}
        for period, start in starts.items():
            for country in (country_of[customer], None):
                groups[period, start, country].append((invoice, customer, kind, amount))
    total = lambda lines, *kinds: sum((a for *_, k, a in lines if k in kinds), Decimal(0))
    return {
        (*key, len({i for i, *_ in g}), len({c for _, c, *_ in g if c}), total(g, "SALE"), total(g, "RETURN"), total(g, "SALE", "RETURN"))
        for key, g in groups.items()
    }


COUNTRY_OF = {0: "Unknown", 1: "France", 2: "France", 3: "Spain", 40_000: "Unknown"}


def test_period_counts_grow_by_new_lines(spark):
    rows = fact_rows(1)
    fact, customers = spark.createDataFrame(rows, FACT), spark.createDataFrame(list(COUNTRY_OF.items()), CUSTOMERS)
    counts = periods.day_counts(fact.where("partition_year = 2010"), customers)
    counts = periods.with_new_lines(counts, fact.where("partition_year = 2011"), customers)
    got = periods.sales_rollup(counts).collect()
    assert len(got) == len({r[:3] for r in got})
    assert {tuple(r) for r in got} == plain_rollup(rows, COUNTRY_OF)


def test_period_counts_follow_customers_who_move(spark):
    rows = fact_rows(2, 100)
    fact, before = spark.createDataFrame(rows, FACT), spark.createDataFrame(list(COUNTRY_OF.items()), CUSTOMERS)
    moved = {**COUNTRY_OF, 2: "Spain"}
    after = spark.createDataFrame(list(moved.items()), CUSTOMERS)
    countries = spark.createDataFrame([("France",), ("Spain",)], "country string")
    counts = periods.recounted(periods.day_counts(fact, before), countries, fact, after)
    assert {tuple(r) for r in periods.sales_rollup(counts).collect()} == plain_rollup(rows, moved)


def test_no_lines_no_periods(spark):
    counts = periods.day_counts(spark.createDataFrame([], FACT), spark.createDataFrame([], CUSTOMERS))
    assert periods.sales_rollup(counts).collect() == []


# ------------------------------------------------------------ returns


def plain_matches(lines):
    left = {l[0]: l[4] for l in lines if l[9] == "SALE"}
    found = set()
    for back in sorted((l for l in lines if l[9] == "RETURN"), key=lambda l: (l[5], l[0])):
        units = abs(back[4])
        sales = [l for l in lines if l[9] == "SALE" and l[2] == back[2] and l[7] == back[7] is not None and l[5] < back[5]]
        for sale in sorted(sales, key=lambda l: (l[5], l[0]), reverse=True):
            taken = min(units, left[sale[0]])
            if taken:
                found.add((back[0], sale[0], taken, taken * sale[6]))
                left[sale[0]] -= taken
                units -= taken
        if units:
            found.add((back[0], None, units, None))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_returns_take_back_the_latest_sales(spark, seed):
    lines = some_lines(600, seed)
    got = match_returns(spark.createDataFrame(lines, TYPED_DDL)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_matches(lines)


def test_returns_by_hand(spark):
    """A sale at the return's own time doesn't count, and a credit note may have a positive quantity."""
    at = lambda hour: datetime(2011, 1, 1, hour)
    lines = [
        line(1, "a", "x", 3, at(1), "2.00"),
        line(2, "b", "x", 1, at(2), "5.00"),
        line(3, "c", "x", 9, at(3)),
        line(4, "Cd", "x", 2, at(3), kind="RETURN"),
        line(5, "Ce", "x", -4, at(3)),
        line(6, "Cf", "x", -1, at(9), customer=None),
    ]
    got = {tuple(r) for r in match_returns(spark.createDataFrame(lines, TYPED_DDL)).collect()}
    assert got == {(4, 2, 1, Decimal(5)), (4, 1, 1, Decimal(2)), (5, 1, 2, Decimal(4)), (5, None, 2, None), (6, None, 1, None)}


# ------------------------------------------------------------ baskets


@pytest.mark.parametrize("support", [0.001, 0.05])
def test_pairs_bought_together(spark, support):
    lines = some_lines(500, 3)
    baskets = defaultdict(set)
    for l in lines:
        if l[9] == "SALE":
            baskets[l[1]].add(l[2])
    single = Counter(s for b in baskets.values() for s in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    n = len(baskets)
    expected = {
        (a, b): (k, k / n, k / single[a], k / single[b], k * n / (single[a] * single[b]))
        for (a, b), k in pairs.items()
        if k >= Decimal(str(support)) * n and k * n > single[a] * single[b]
    }
    got = bought_together(spark.createDataFrame(lines, TYPED_DDL), support).collect()
    assert expected and len(got) == len(expected)
    for a, b, *figures in got:
        assert tuple(figures) == pytest.approx(expected[a, b])


# ------------------------------------------------------------ seasons


def quantile(values):
    ordered = sorted(values)
    whole, rest = divmod(99 * (len(ordered) - 1), 100)
    low, high = ordered[whole], ordered[min(whole + 1, len(ordered) - 1)]
    return low + (high - low) * Decimal(rest) / 100


def test_unusual_for_product_and_season(spark):
    lines = some_lines(700, 4)
    season = lambda l: (l[5].month - 1) // 3
    expected, seen = {}, set()
    for l in lines:
        same = [o for o in lines if o[2] == l[2]]
        close = [o for o in same if season(o) == season(l)]
        name, group = next((n, g) for n, g in [("product_season", close), ("product", same), ("all", lines)] if n == "all" or len(g) >= 60)
        expected[l[0]] = (name, abs(l[4]) > quantile([abs(o[4]) for o in group]), l[6] > quantile([o[6] for o in group]))
        seen.add(name)
    valid = spark.createDataFrame(lines, TYPED_DDL)
    overall = outlier_thresholds(valid)
    got = seasonal_outliers(flag_outliers(valid, overall), overall, 60).collect()
    assert len(got) == len(lines) and seen == {"product_season", "product", "all"}
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_rare_products_keep_the_overall_flags(spark):
    valid = spark.createDataFrame(some_lines(50, 5), TYPED_DDL)
    overall = outlier_thresholds(valid)
    rows = seasonal_outliers(valid, overall).where(F.col("compared_with") == "all").drop("compared_with")
    flags = flag_outliers(valid, overall).select("source_row_number", "quantity_outlier", "price_outlier")
    assert sorted(rows.collect()) == sorted(flags.collect())
