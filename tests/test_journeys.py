"""Journeys of one very busy user, dealt out to many ranges, against plain Python versions."""

import datetime as dt
import json
import random

import pytest

from cartwheel.operators.journeys import failed_login_runs, last_touch, visit_paths, visits

START = dt.datetime(2025, 10, 1)
EVENTS = "event_id long, timestamp timestamp_ntz, user_id string, session_id string, event_type string, parameters string"


def _time(pick):
    return START + dt.timedelta(minutes=pick.randrange(400))


def _made_up_events(pick):
    """Random events, made up for the test, nearly all of one user and one session, with many ties."""
    rows = []
    for i in range(1500):
        kind = pick.choice(["search", "product_view", "add_to_cart", "purchase", "page_view"])
        payload = {"search_query": pick.choice(["TEA", "cup", "", "x"]), "product_id": pick.choice(["P1", "P2", "P9"])}
        user, session = pick.choice([("u", "s")] * 9 + [("v", "t"), (None, None)])
        rows.append((i, pick.choice([_time(pick)] * 30 + [None]), user, session, kind, json.dumps(payload)))
    return rows


@pytest.fixture(scope="module")
def events():
    return _made_up_events(random.Random(5))


def test_last_touch(spark, events):
    pick = random.Random(6)
    names = {"P1": "Green tea", "P2": "Tea cup", "P3": None}
    orders = [(f"o{i}", pick.choice([_time(pick)] * 20 + [None]), pick.choice(["u"] * 9 + ["v", None])) for i in range(200)]
    items = [(i, f"o{pick.randrange(210)}", pick.choice(["P1", "P2", "P3", "P9", None])) for i in range(400)]
    got = last_touch(
        spark.createDataFrame(items, "order_item_id long, order_id string, product_id string"),
        spark.createDataFrame(orders, "order_id string, order_date timestamp_ntz, user_id string"),
        spark.createDataFrame(events, EVENTS),
        spark.createDataFrame(list(names.items()), "product_id string, product_name string"),
    )
    placed = {order_id: (time, user) for order_id, time, user in orders}
    wanted = set()
    for item, order_id, product in items:
        time, user = placed.get(order_id, (None, None))
        touches = []
        for event, at, who, _, kind, payload in events:
            if None in (time, user, at) or who != user or at >= time:
                continue
            payload = json.loads(payload)
            name = names.get(product)
            if (kind == "product_view" and payload["product_id"] == product) or (
                kind == "search" and name and payload["search_query"].lower() in name.lower()
            ):
                touches.append((at, event, kind))
        last = max(touches, default=(None, None, None))
        search = max((t for t in touches if t[2] == "search"), default=(None, None))
        wanted.add((item, order_id, product, last[1], last[2], last[0], search[1]))
    assert {tuple(r) for r in got.collect()} == wanted


@pytest.mark.parametrize("steps", [("search", "product_view", "add_to_cart", "purchase"), ("search", "search"), ("purchase",)])
def test_visit_paths(spark, events, steps):
    got = visit_paths(spark.createDataFrame(events, EVENTS), steps, limit_minutes=10)
    wanted = set()
    for session in ("s", "t"):
        visit = sorted((at, event, kind) for event, at, _, where, kind, _ in events if where == session and at)
        for i, first in enumerate(visit):
            path, at = [first], i
            for kind in steps[1:]:
                at = next((j for j in range(at + 1, len(visit)) if visit[j][2] == kind), len(visit))
                if at < len(visit):
                    path.append(visit[at])
            if first[2] == steps[0] and len(path) == len(steps) and path[-1][0] - first[0] <= dt.timedelta(minutes=10):
                wanted.add((first[1], session, tuple(p[1] for p in path), tuple(p[0] for p in path)))
    assert {(r[0], r[1], tuple(r[2]), tuple(r[3])) for r in got.collect()} == wanted


def test_failed_login_runs(spark):
    pick = random.Random(8)
    # Made-up attempts, most of them by one account.
    rows = [(i, _time(pick), pick.choice(["u"] * 9 + ["v"]), pick.choice(["failed"] * 5 + ["success", None]), pick.choice(["1.1.1.1", "2.2.2.2", None])) for i in range(900)]
    got = failed_login_runs(spark.createDataFrame(rows, "event_id long, timestamp timestamp_ntz, user_id string, status string, ip_address string"))
    wanted = set()
    for user in ("u", "v"):
        run = []
        for row in sorted((r for r in rows if r[2] == user), key=lambda r: (r[1], r[0])) + [(None, None, user, "end", None)]:
            if row[3] == "failed":
                run.append(row)
                continue
            if len(run) >= 3:
                followed = row[1] if row[3] == "success" else None
                wanted.add((run[0][0], user, len(run), run[0][1], run[-1][1], len({r[4] for r in run} - {None}), followed))
            run = []
    assert {tuple(r) for r in got.collect()} == wanted


@pytest.mark.parametrize("pause", [0, 2])
def test_visits_end_at_long_pauses(spark, events, pause):
    wanted = set()
    for user in ("u", "v"):
        visit = []
        for event in sorted((e for e in events if e[2] == user and e[1]), key=lambda e: (e[1], e[0])) + [None]:
            if visit and (event is None or event[1] - visit[-1][1] > dt.timedelta(minutes=pause)):
                bought = sum(e[4] == "purchase" for e in visit)
                wanted.add((visit[0][0], user, visit[0][1], visit[-1][1], len(visit), len({e[3] for e in visit}), bought))
                visit = []
            visit.append(event)
    got = [tuple(r) for r in visits(spark.createDataFrame(events, EVENTS), pause).collect()]
    assert len(got) == len(wanted) > 2 and set(got) == wanted
