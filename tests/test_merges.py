"""Merged accounts against a model in plain Python, and against the tables' declared rules."""

import collections
import datetime as dt

import pytest

from bazaar.operators import merges
from bazaar.operators.integrity import constraint_violations
from bazaar.schemas import SCHEMAS
from bazaar.tables import load_tables


def model(t):
    """The merged tables as lists of dicts, and each person's ids."""
    rows = {name: [row.asDict() for row in t[name].collect()] for name in ("members", *merges.MEMBER_COLUMNS)}
    by_email = collections.defaultdict(list)
    for m in rows["members"]:
        if m["email"].strip():
            by_email[m["email"].strip().lower()].append(m["id"])
    people = {min(ids): sorted(ids)[1:] for ids in by_email.values() if len(ids) > 1}
    kept = {i: first for first, rest in people.items() for i in (first, *rest)}
    rows["members"] = [m for m in rows["members"] if kept.get(m["id"], m["id"]) == m["id"]]
    touched = collections.defaultdict(list)
    for name, columns in merges.MEMBER_COLUMNS.items():
        for row in [row for row in rows[name] if any(row[c] in kept for c in columns)]:
            rows[name].remove(row)
            touched[name].append({**row, **{c: kept.get(row[c], row[c]) for c in columns}})

    def groups(name, *keys):
        out = collections.defaultdict(list)
        for row in touched[name]:
            out[tuple(row[k] for k in keys)].append(row)
        return out.values()
    touched["account_balance"] = [{**g[0], "balance_cents": sum(r["balance_cents"] for r in g)} for g in groups("account_balance", "user_id")]
    touched["inventory"] = [{**g[0], "quantity": sum(r["quantity"] for r in g)} for g in groups("inventory", "user_id", "product_id")]
    gone = set()
    for subject in ("product", "seller"):
        stay = [max(g, key=lambda r: (r["updated_at"], r["id"])) for g in groups(f"{subject}_review", "user_id", f"{subject}_id")]
        gone |= {(subject, r["id"]) for r in touched[f"{subject}_review"]} - {(subject, r["id"]) for r in stay}
        touched[f"{subject}_review"] = stay
    touched["review_votes"] = [max(g, key=lambda r: (r["created_at"], r["vote_value"])) for g in groups("review_votes", "user_id", "review_id", "subject")]
    for name in merges.MEMBER_COLUMNS:
        rows[name] += touched[name]
    rows["review_votes"] = [v for v in rows["review_votes"] if (v["subject"], v["review_id"]) not in gone]
    return rows, people


def check(t):
    rows, people = model(t)
    res = merges.merge_duplicate_members(t)
    text = lambda row: tuple(str(value) for value in row.values())
    for name, df in res.tables.items():
        assert collections.Counter(text(r.asDict()) for r in df.select(*t[name].columns).collect()) == collections.Counter(map(text, rows[name])), name
    count = lambda name, column, i: sum(r[column] == i for r in rows[name])
    want = {i: (others, sum(r["balance_cents"] for r in rows["account_balance"] if r["user_id"] == i), count("order_headers", "buyer_id", i), count("order_items", "seller_id", i),
                count("inventory", "user_id", i), sum(r["quantity"] for r in rows["inventory"] if r["user_id"] == i),
                count("product_review", "user_id", i) + count("seller_review", "user_id", i), count("seller_review", "seller_id", i)) for i, others in people.items()}
    assert {r.kept_id: tuple(r)[1:] for r in res.people.collect()} == want
    return res, want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_tables_match_the_model(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}")
    res, want = check(t)
    assert want
    failures = lambda tables: collections.Counter((r.table_name, r.rule) for r in constraint_violations(tables).collect())
    assert not failures({**{name: t[name] for name in SCHEMAS}, **res.tables}) - failures(t)


def test_colliding_rows_are_combined(spark):
    """Made-up members: 1, 2 and 5 are one person, 3 and 4 have blank e-mails, 6 stands alone."""
    ts = lambda day: dt.datetime(2024, 1, day)
    data = {
        "members": [(i, e, "n", "a", "", ts(1), None, None) for i, e in ((1, "A@x"), (2, " a@X\t"), (5, "a@x"), (3, " "), (4, ""), (6, "á@x"))],
        "account_balance": [(2, 10), (5, -3), (6, 7)], "balance_tx": [(1, 5, 1, ts(1), None)], "products": [], "requests": [],
        "order_headers": [(1, 5, ts(1), 1, True), (2, None, ts(1), 1, True)], "order_items": [(1, 1, 1, 2, 1, 1, None), (2, 1, 1, None, 1, 1, None)],
        "inventory": [(1, 7, 2_000_000_000), (2, 7, 2_000_000_000), (2, 8, 3), (6, 7, 1), (6, 7, 2)],
        "product_review": [(1, 1, 7, 5, "", ts(1), ts(3)), (2, 2, 7, 1, "", ts(1), ts(3)), (3, 6, 7, 1, "", ts(1), ts(1))],
        "seller_review": [(1, 6, 1, 5, "", ts(1), ts(4)), (2, 6, 5, 1, "", ts(1), ts(3)), (3, 1, 2, 1, "", ts(1), ts(1))],
        "review_votes": [(1, 3, "product", 1, ts(1)), (2, 3, "product", -1, ts(2)), (6, 1, "product", 1, ts(1)), (6, 2, "seller", 1, ts(1)), (6, 2, "product", 1, ts(1))],
        "cart_lines": [(1, 1, 5, 7, 1, ts(1))],
    }
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}
    res = merges.merge_duplicate_members(tables)
    assert [tuple(r) for r in res.people.collect()] == [(1, [2, 5], 7, 1, 1, 2, 2**31 + 2, 2, 2)]
    assert sorted(map(tuple, res.tables["inventory"].collect())) == [(1, 7, 2**31 - 1), (1, 8, 3), (6, 7, 1), (6, 7, 2)]
    assert sorted((r.user_id, r.review_id, r.subject, r.vote_value) for r in res.tables["review_votes"].collect()) == [(1, 3, "product", -1), (6, 2, "product", 1)]
    assert sorted(r.id for r in res.tables["seller_review"].collect()) == [1, 3]
