"""The customer dimension against a plain union of accounts and e-mails."""

import os
from collections import defaultdict

import pytest

from commerce_marts.plans.customers import dim_customers, dim_customers_frame
from commerce_marts.plans.orders import CURRENT_ORDERS_SQL
from oracle import duck


def brute_force(orders):
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    placed = []
    for user, email, created in orders:
        email = (email or "").strip().lower() or None
        nodes = [node for node in (("account", user), ("email", email)) if node[1] is not None]
        if nodes:
            parent[root(nodes[0])] = root(nodes[-1])
            placed.append((nodes[0], user, email, created))
    groups = defaultdict(list)
    for node, *order in placed:
        groups[root(node)].append(order)
    out = []
    for rows in groups.values():
        users, emails, times = (
            {r[i] for r in rows if r[i] is not None} for i in range(3))
        out.append((min(users, default=None), min(emails, default=None), len(users), len(emails),
                    len(rows), min(times), max(times)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_brute_force(spark, folder):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders = duck(source_dir).sql(
        f"SELECT user_id, email, created_at FROM ({CURRENT_ORDERS_SQL})").fetchall()
    got = sorted((tuple(r) for r in dim_customers(spark, source_dir).collect()), key=repr)
    assert got == brute_force(orders)


def test_chain_of_accounts_and_emails_is_one_customer(spark):
    # Made-up orders: 1 - a - 2 - b - guest; 3 alone; one without either.
    rows = [(1, " A@x "), (2, "a@X"), (2, "b@x"), (None, "B@x\t"), (3, "  "), (None, None)]
    orders = spark.createDataFrame(rows, "user_id long, email string") \
        .selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' AS created_at")
    got = {tuple(r)[:5] for r in dim_customers_frame(orders).collect()}
    assert got == {(1, "a@x", 2, 2, 4), (3, None, 1, 0, 1)}
