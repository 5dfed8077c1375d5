"""The batch visit jobs against a row-at-a-time version of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera import jobs
from tessera.plans import ingest
from tessera.sources.tables import SourceTables

GENDERS = {"all_male", "all_female", "mixed", "unknown"}


def _valid(r) -> bool:
    required = ["visit_date", "party_size", "meal_type", "ordered_alcohol", "food_bill", "alcohol_bill",
                "method_id", "tip", "discount"]
    if any(r[f] is None for f in required):
        return False
    return (
        r["party_size"] > 0
        and (r["wait_time"] is None or r["wait_time"] >= 0)
        and (r["gender"] is None or r["gender"] in GENDERS)
        and 1 <= r["meal_type"] <= 4
        and 1 <= r["method_id"] <= 3
        and r["food_bill"] >= 0 and r["alcohol_bill"] >= 0 and r["tip"] >= 0
        and 0 <= r["discount"] <= 1
    )


def _lower(x):
    return None if x is None else x.lower()


def sequential_new_visits(model, requests):
    """One request at a time, in src_ord order, as a stored procedure would add them."""
    rests = [(r.rest_id, r.rest_name) for r in model.restaurant.collect()]
    servers = [(s.server_id, s.server_name) for s in model.server.collect()]
    custs = [(c.cust_id, c.cust_name, c.cust_phone, c.cust_email) for c in model.customer.collect()]
    next_visit = max(v.visit_id for v in model.visit.select("visit_id").collect()) + 1
    bridges = []
    out = {}
    for req in sorted((r.asDict() for r in requests.collect()), key=lambda r: r["src_ord"]):
        if not _valid(req) or req["rest_name"] is None:
            out[req["src_ord"]] = (False, None, None, None, None)
            continue
        sid = None
        needs_server = req["server_name"] is not None and req["server_name"] != "N/A"
        if needs_server:
            ids = [i for i, n in servers if _lower(n) == _lower(req["server_name"])]
            sid = min(ids) if ids else None
            if sid is None and (req["work_start"] is None or req["hourly_rate"] is None):
                out[req["src_ord"]] = (False, None, None, None, None)
                continue
        ids = [i for i, n in rests if _lower(n) == _lower(req["rest_name"])]
        if ids:
            rid = min(ids)
        else:
            rid = max(i for i, _ in rests) + 1
            rests.append((rid, req["rest_name"]))
        if needs_server and sid is None:
            sid = max(i for i, _ in servers) + 1
            servers.append((sid, req["server_name"]))
            bridges.append((rid, sid))
        cid = None
        triple = (req["cust_name"], req["cust_phone"], req["cust_email"])
        if any(x is not None for x in triple):
            key = (_lower(triple[0]), triple[1], triple[2])
            ids = [i for i, n, p, e in custs if (_lower(n), p, e) == key]
            if ids:
                cid = min(ids)
            else:
                cid = max(i for i, *_ in custs) + 1
                custs.append((cid, *triple))
        out[req["src_ord"]] = (True, next_visit, rid, sid, cid)
        next_visit += 1
    return out, bridges


def _as_dict(rows):
    return {r.src_ord: (r.accepted, r.visit_id, r.rest_id, r.server_id, r.cust_id) for r in rows}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return jobs.stored_model(spark, small_dir)


def test_new_visits_match_row_at_a_time(spark, small_dir, model):
    requests = SourceTables(spark, small_dir).visit_requests
    batch = ingest.store_new_visits(model, requests)
    want, bridges = sequential_new_visits(model, requests)
    assert _as_dict(batch.results.collect()) == want
    got_bridges = sorted(tuple(r) for r in batch.rows["restaurant_server"].collect())
    assert got_bridges == sorted(bridges)


def _request(spark, rows):
    cols = (
        "src_ord long, rest_name string, city string, state string, has_service boolean, server_name string, "
        "server_tin string, birth_date date, work_start date, work_end date, hourly_rate decimal(5,2), "
        "cust_name string, cust_phone string, cust_email string, loyalty_member boolean, visit_date date, "
        "visit_time string, wait_time int, party_size int, gender string, meal_type int, ordered_alcohol boolean, "
        "food_bill decimal(10,2), alcohol_bill decimal(10,2), method_id int, tip decimal(10,2), "
        "discount decimal(10,2)"
    )
    return spark.createDataFrame(rows, cols)


def _visit(**overrides):
    base = dict(
        visit_date=dt.date(2025, 3, 1), visit_time="12:00:00", wait_time=5, party_size=2, gender="mixed",
        meal_type=2, ordered_alcohol=True, food_bill=Decimal("65.00"), alcohol_bill=Decimal("22.50"),
        method_id=3, tip=Decimal("5.00"), discount=Decimal("0.10"),
    )
    base.update(overrides)
    return base


def _row(src_ord, rest, server=None, start=dt.date(2020, 1, 1), rate=Decimal("15.00"), cust=(None, None, None),
         **visit):
    v = _visit(**visit)
    return (
        src_ord, rest, "Testville", "TX", True, server, None, None, start, None, rate,
        cust[0], cust[1], cust[2], False, v["visit_date"], v["visit_time"], v["wait_time"], v["party_size"],
        v["gender"], v["meal_type"], v["ordered_alcohol"], v["food_bill"], v["alcohol_bill"], v["method_id"],
        v["tip"], v["discount"],
    )


def test_new_visits_edge_cases(spark, model):
    stored_server = model.server.first().server_name
    stored_rest = model.restaurant.first().rest_name
    rows = [
        # a stored server at a new restaurant: the restaurant is created, no bridge row
        _row(1, "Brand New Diner", server=stored_server),
        # a new server named without a start date, before any request creates it: rejected
        _row(2, stored_rest, server="Made Up Server", start=None),
        # the same new server, now creatable
        _row(3, stored_rest.upper(), server="made up server"),
        # later requests reuse it even without a start date
        _row(4, stored_rest, server="MADE UP SERVER", start=None),
        # two requests naming one new customer, both with a null phone (a made-up person)
        _row(5, stored_rest, cust=("Pat Example", None, "pat@example.test")),
        _row(6, stored_rest, cust=("pat example", None, "pat@example.test")),
        # broken visit rules
        _row(7, stored_rest, party_size=0),
        _row(8, stored_rest, discount=Decimal("1.50")),
        _row(9, stored_rest, gender="other"),
        _row(10, None),
    ]
    requests = _request(spark, rows)
    batch = ingest.store_new_visits(model, requests)
    want, bridges = sequential_new_visits(model, requests)
    got = _as_dict(batch.results.collect())
    assert got == want
    assert [k for k, v in sorted(got.items()) if not v[0]] == [2, 7, 8, 9, 10]
    assert got[5][4] == got[6][4]
    assert got[3][3] == got[4][3]
    assert sorted(tuple(r) for r in batch.rows["restaurant_server"].collect()) == sorted(bridges)
    assert len(bridges) == 1


def test_keyed_visits(spark, small_dir, model):
    requests = SourceTables(spark, small_dir).keyed_requests
    batch = ingest.store_visits(model, requests)
    rests = {r.rest_id for r in model.restaurant.collect()}
    servers = {r.server_id for r in model.server.collect()}
    custs = {r.cust_id for r in model.customer.collect()}
    next_visit = max(v.visit_id for v in model.visit.select("visit_id").collect()) + 1
    want = {}
    for req in sorted((r.asDict() for r in requests.collect()), key=lambda r: r["src_ord"]):
        ok = (
            _valid(req) and req["rest_id"] in rests
            and (req["server_id"] is None or req["server_id"] in servers)
            and (req["cust_id"] is None or req["cust_id"] in custs)
        )
        want[req["src_ord"]] = (ok, next_visit if ok else None)
        next_visit += 1 if ok else 0
    got = {r.src_ord: (r.accepted, r.visit_id) for r in batch.results.collect()}
    assert got == want
    assert batch.rows["payment"].count() == sum(1 for ok, _ in want.values() if ok)
