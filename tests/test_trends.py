"""Summaries of fixed size keep their promised error; accounts and typos against plain versions."""

import collections
import datetime as dt
import itertools
import json
import random

from pyspark.sql import functions as F

from cartwheel.operators import trends
from cartwheel.operators.accounts import linked_accounts
from cartwheel.operators.typos import typo_search

DAY = dt.datetime(2025, 10, 1)


def test_delivery_times_by_rank(spark):
    pick = random.Random(1)
    # Made-up deliveries over two months, with ties, for one carrier and a missing one.
    events, hours = [], collections.defaultdict(list)
    for order in range(12_000):
        shipped, took, carrier = DAY + dt.timedelta(hours=pick.randrange(700)), pick.randrange(-3, 130), pick.choice(["UPS", None])
        events += [(2 * order, f"o{order}", "shipped", shipped, carrier), (2 * order + 1, f"o{order}", "delivered", shipped + dt.timedelta(hours=took), None)]
        if took >= 0:
            hours[carrier, (shipped + dt.timedelta(hours=took)).date().replace(day=1)].append(took)
    status = spark.createDataFrame(events, "status_event_id long, order_id string, status string, timestamp timestamp_ntz, carrier string")
    rows = trends.delivery_time_percentiles(trends.delivery_time_summaries(status), F.trunc("day", "month").alias("month")).collect()
    assert {(r.carrier, r.month): r.deliveries for r in rows} == {k: len(v) for k, v in hours.items()}
    for row, (q, column) in itertools.product(rows, [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]):
        times, value = hours[row.carrier, row.month], row[column]
        assert sum(t <= value for t in times) >= (q - 0.005) * len(times)
        assert sum(t < value for t in times) <= (q + 0.005) * len(times)


def test_frequent_terms_have_true_bounds(spark):
    pick = random.Random(2)
    # Made-up searches: a few frequent terms among very many rare ones.
    terms = [pick.choice([" Tea", "cup ", f"rare {pick.randrange(9000)}", f"rare {pick.randrange(9000)}", "", None]) for _ in range(20_000)]
    rows = [(DAY + dt.timedelta(days=i % 2), "search", json.dumps({"search_query": t})) for i, t in enumerate(terms)]
    events = spark.createDataFrame(rows, "timestamp timestamp_ntz, event_type string, parameters string").repartition(9)
    summaries = trends.search_term_summaries(events, size=50)
    assert all(len(r.terms) <= 50 for r in summaries.collect())
    found = trends.top_search_terms(summaries, percent=5).collect()
    true = collections.Counter((i % 2, t.strip(" ").lower()) for i, t in enumerate(terms) if t and t.strip(" "))
    for parity in (0, 1):
        searches = sum(n for (p, _), n in true.items() if p == parity)
        day = [r for r in found if r.day == (DAY + dt.timedelta(days=parity)).date()]
        assert {r.term for r in day} == {"tea", "cup"} and {r.searches for r in day} == {searches}
        assert all(r.count_low <= true[parity, r.term] <= r.count_high <= r.count_low + searches / 51 for r in day)


def test_users_count_once_for_each_stretch_of_days(spark):
    at = lambda day: DAY + dt.timedelta(days=day)
    logins = [(at(0), "a"), (at(0), "a"), (at(1), "a"), (at(1), "b"), (at(6), "a"), (at(7), None), (None, "c")]
    got = trends.active_users(spark.createDataFrame(logins, "timestamp timestamp_ntz, user_id string"), days=3)
    assert [r.active_users for r in got.orderBy("day").collect()] == [1, 2, 2, 2, 0, 0, 1, 1]


def test_long_chains_and_shared_devices(spark):
    login = lambda user, mac, status="success": (user, status, json.dumps({"mac_address": mac}))
    # Made-up accounts: a chain of 40 through shared devices, one device with 500 users, and loners.
    logins = [login(f"c{i:02}", f"m{j}") for i in range(40) for j in (i, i + 1)] + [login(f"d{i:03}", " BIG ") for i in range(500)]
    logins += [login("x", ""), login("y", None), login("z", "m1", "failed"), (None, "success", '{"mac_address": "m1"}')]
    signups = [("x", None), ("y", " "), ("new", "Me@x.org"), ("d000", "me@X.org "), (None, "me@x.org")]
    got = linked_accounts(
        spark.createDataFrame(logins, "user_id string, status string, parameters string"),
        spark.createDataFrame(signups, "user_id string, email string"),
    )
    groups = {r.user_id: (r.group_id, r.group_size) for r in got.collect()}
    wanted = {f"c{i:02}": ("c00", 40) for i in range(40)} | {f"d{i:03}": ("d000", 501) for i in range(500)}
    assert groups == wanted | {"new": ("d000", 501)} | {user: (user, 1) for user in "xyz"}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_searches_with_typing_errors(spark):
    searches = ["green tae", "GREEN green", "café", "cafe", "kup", "", " - ", None, "teapots", "a", "x" * 5000 + " tea", "tea tea cup", "日本"]
    names = [("P1", "Green Tea"), ("P2", "Café-cup 2"), ("P3", None), ("P4", "日本 tea"), ("P5", "--")]
    rows = [("search", json.dumps({"search_query": s})) for s in searches + searches[:2]]
    got = typo_search(
        spark.createDataFrame(rows, "event_type string, parameters string"),
        spark.createDataFrame(names, "product_id string, product_name string"),
    )
    split = lambda text: "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    wanted = set()
    for search, (product, name) in itertools.product(set(searches), names):
        if split(search) and split(name):
            edits = [min(_edits(w, v) if abs(len(w) - len(v)) < 3 else 9 for v in split(name)) for w in split(search)]
            if max(edits) <= 2:
                wanted.add((search, product, sum(edits)))
    assert {tuple(r) for r in got.collect()} == wanted
