"""Registration and profile updates against a one-request-at-a-time model."""

import pytest

from bazaar.operators import members as mem
from bazaar.tables import load_tables


def _strip(s):
    return (s or "").strip()


def _requests(t, action):
    seen, out = set(), []
    for r in t.requests.filter(f"action = '{action}'").collect():
        if r.seq not in seen:
            seen.add(r.seq)
            out.append(r)
    return sorted(out, key=lambda r: r.seq)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_matches_sequential_model(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    res = mem.register_users(t.requests, t.members, t.account_balance)
    got = {r.seq: (r.status, tuple(r.errors), r.user_id, r.email) for r in res.outcomes.collect()}
    taken = {r.email for r in t.members.select("email").collect()}
    next_id = max(r.id for r in t.members.select("id").collect())
    want = {}
    for r in _requests(t, "register"):
        email, name, addr = _strip(r.email).lower(), _strip(r.full_name), _strip(r.address)
        errs = [e for e, bad in ((mem.EMAIL_NEEDS_AT, "@" not in email), (mem.NAME_REQUIRED, not name),
                                 (mem.ADDRESS_REQUIRED, not addr)) if bad]
        if not errs and email in taken:
            errs = [mem.EMAIL_REGISTERED]
        if errs:
            want[r.seq] = ("rejected", tuple(errs), None, email)
        else:
            next_id += 1
            taken.add(email)
            want[r.seq] = ("created", (), next_id, email)
    assert got == want
    assert res.members.count() == t.members.count() + sum(1 for v in want.values() if v[0] == "created")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_updates_match_sequential_model(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    got = {r.seq: (r.status, r.error, r.email, r.full_name, r.address)
           for r in mem.update_profiles(t.requests, t.members).outcomes.collect()}
    state = {r.id: {"email": r.email, "full_name": r.full_name, "address": r.address} for r in t.members.collect()}
    holders = {}
    for uid, s in state.items():
        holders.setdefault(s["email"], set()).add(uid)
    want = {}
    for r in _requests(t, "update_profile"):
        if r.user_id not in state:
            want[r.seq] = ("not_found", None, None, None, None)
            continue
        cur = state[r.user_id]
        e = None if r.email is None else _strip(r.email).lower()
        fn = None if r.full_name is None else _strip(r.full_name)
        ad = None if r.address is None else _strip(r.address)
        err = None
        if e is not None and "@" not in e:
            err = mem.EDIT_NEEDS_AT
        elif e is not None and e != cur["email"] and holders.get(e, set()) - {r.user_id}:
            err = mem.EMAIL_IN_USE
        elif fn is not None and not fn:
            err = mem.NAME_EMPTY
        elif ad is not None and not ad:
            err = mem.ADDRESS_EMPTY
        if err is None:
            if e is not None:
                holders.setdefault(e, set()).add(r.user_id)
                cur["email"] = e
            if fn is not None:
                cur["full_name"] = fn
            if ad is not None:
                cur["address"] = ad
        want[r.seq] = ("rejected" if err else "updated", err, cur["email"], cur["full_name"], cur["address"])
    assert got == want and len(want) > 50


def test_profile_updates_with_shared_starting_email(spark):
    # Made-up members for the test; 1 and 2 start with the same e-mail.
    members = spark.createDataFrame(
        [(1, "a@x", "Ann", "1 St", "", None), (2, "a@x", "Bo", "2 St", "", None), (3, "c@x", "Cy", "3 St", "", None)],
        "id long, email string, full_name string, address string, password_hash string, created_at timestamp")
    members = members.selectExpr("*", "cast(null as array<int>) cart", "cast(null as array<int>) purchases")
    rows = [(1, 1, "a@x", None, None), (2, 3, " A@X ", None, None), (3, 2, "b@x", None, None),
            (4, 2, "a@x", None, None), (5, 3, None, "  ", None), (6, 3, "d@x", "Cyd", None), (7, 9, "z@x", None, None)]
    requests = spark.createDataFrame(
        [(s, None, u, "update_profile", e, n, a) for s, u, e, n, a in rows],
        "seq long, ts timestamp, user_id long, action string, email string, full_name string, address string")
    res = mem.update_profiles(requests, members)
    got = {r.seq: (r.status, r.error, r.email, r.full_name) for r in res.outcomes.collect()}
    assert got == {
        1: ("updated", None, "a@x", "Ann"),
        2: ("rejected", mem.EMAIL_IN_USE, "c@x", "Cy"),
        3: ("updated", None, "b@x", "Bo"),
        4: ("rejected", mem.EMAIL_IN_USE, "b@x", "Bo"),
        5: ("rejected", mem.NAME_EMPTY, "c@x", "Cy"),
        6: ("updated", None, "d@x", "Cyd"),
        7: ("not_found", None, None, None),
    }
    assert {r.id: r.email for r in res.members.collect()} == {1: "a@x", 2: "b@x", 3: "d@x"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_matches_reference_sql(spark, data_root, folder):
    from tests.helpers import assert_same, duck
    root = f"{data_root}/{folder}"
    assert_same(mem.register_users_job(spark, root), duck(root), mem.REGISTER_USERS_SQL) > 0
