import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.asof import as_of_join
from starloom.plans.buyers import buyer_blocks, distinct_buyers
from starloom.plans.nearby import pairs_within
from tests.conftest import data_dir

START = dt.datetime(2023, 1, 1)


def test_as_of_join_takes_the_newest_earlier_row(spark):
    rnd = random.Random(5)
    times = [START + dt.timedelta(days=rnd.randrange(400), hours=rnd.randrange(3)) for _ in range(600)]
    left = [(i, rnd.choice("aaaab") if i % 50 else None, t if i % 17 else None) for i, t in enumerate(times)]
    right = [(rnd.choice("abc"), START + dt.timedelta(days=rnd.randrange(400)), n, f"v{n}") for n in range(40)]
    right += [("a", right[0][1], 100, "later"), ("a", right[0][1], 99, "earlier"), ("b", None, 7, "no time"), (None, START, 8, "no key")]
    by_key = defaultdict(list)
    for k, t, n, v in right:
        if t:
            by_key[k].append((t, n, v))
    want = {}
    for i, k, t in left:
        earlier = [r for r in by_key[k] if k and t and r[0] <= t]
        want[i] = max(earlier)[1:] if earlier else (None, None)
    got = as_of_join(
        spark.createDataFrame(left, "i int, k string, at timestamp_ntz").repartition(4),
        spark.createDataFrame(right, "k string, since timestamp_ntz, n int, v string"),
        "k", "at", "since", ["n"],
    ).collect()
    assert len(got) == len(left)
    assert {r.i: (r.n, r.v) for r in got} == want


def test_pairs_across_the_date_line_and_the_poles(spark):
    rnd = random.Random(2)
    spots = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    spots += [(10, 179.9), (10, -179.9), (89.9, 0), (89.9, 180), (-90, 77), (-89.8, -20), (0, 0), (0, 0.449), (0, 0.451)]

    def km(a, b):
        (y, x), (v, u) = (map(math.radians, p) for p in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))

    left = spark.createDataFrame([(i, float(y), float(x)) for i, (y, x) in enumerate(spots)], "i int, lat double, lng double")
    right = left.select(F.col("i").alias("j"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    for reach in (50.0, 2000.0):
        want = {(i, j) for i, a in enumerate(spots) for j, b in enumerate(spots) if km(a, b) <= reach}
        rows = pairs_within(left, right, reach).select("i", "j").collect()
        assert len(rows) == len(want) and {(r.i, r.j) for r in rows} == want


def test_buyers_of_any_range(spark):
    src = jobs.sources(spark, data_dir("sf0.01"))
    people = src.shoppers.select("customer_id", "customer_unique_id").distinct()
    pairs = src.purchases.join(people, "customer_id").select(F.to_date("order_purchase_timestamp").alias("d"), "customer_unique_id").dropna()
    days = defaultdict(set)
    for d, person in pairs.distinct().collect():
        days[d].add(person)
    rnd = random.Random(4)
    first = min(days)
    ranges = [(first + dt.timedelta(days=a), first + dt.timedelta(days=a + rnd.choice([0, 1, 6, 50, 364, 1500]))) for a in rnd.choices(range(900), k=60)]
    got = distinct_buyers(buyer_blocks(src), spark.createDataFrame([*ranges, ranges[0]], "first date, last date"))
    found = {(r["first"], r["last"]): r.buyers for r in got.collect()}
    for a, b in ranges:
        exact = len(set().union(*(people for d, people in days.items() if a <= d <= b)))
        assert abs(found.get((a, b), 0) - exact) <= max(2, 0.05 * exact)
