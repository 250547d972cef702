"""Dense keys and exact order statistics over range partitions, against brute force."""

import random

from saleswright.operators.ordering import dense_keys


def test_dense_keys_follow_code_point_order(spark):
    rng = random.Random(7)
    # Made-up codes, with non-ASCII and mixed case so byte and code point order matter.
    codes = {f"{rng.choice(['A', 'b', 'Z', 'é', 'Ω', '1'])}{rng.randint(0, 10**6)}" for _ in range(3000)}
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(7)
    keyed = dense_keys(df, "code", "key").collect()
    expected = {c: i + 1 for i, c in enumerate(sorted(codes))}
    assert {r["code"]: r["key"] for r in keyed} == expected


def test_dense_keys_numeric(spark):
    ids = random.Random(3).sample(range(-10**9, 10**9), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    keyed = {r["id"]: r["k"] for r in dense_keys(df, "id", "k").collect()}
    assert keyed == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_quantile_neighbours_against_sorting(spark):
    from saleswright.operators.ordering import quantile_neighbours

    rng = random.Random(5)
    rows = [("a", rng.choice([1, 1, 1, 2, 3, 50, 50, 900])) for _ in range(2501)]
    rows += [("b", rng.randint(0, 10**6)) for _ in range(101)] + [("b", None)] * 7
    df = spark.createDataFrame(rows, "m string, v long").repartition(6)
    got = {r["m"]: r for r in quantile_neighbours(df, "m", "v", 99).collect()}
    for name in ["a", "b"]:
        ordered = sorted(v for m, v in rows if m == name and v is not None)
        n = len(ordered)
        low, hundredths = divmod(99 * (n - 1), 100)
        high = low + (1 if hundredths else 0)
        assert (got[name]["n"], got[name]["low"], got[name]["high"], got[name]["hundredths"]) == (
            n, ordered[low], ordered[high], hundredths
        )
