"""Traced money, round trips, dense groups and recurring payments against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from riskbeam.operators import cores, payments, tracing
from riskbeam.plans import payments as jobs
from riskbeam.plans.transactions import risk_country_counterparty_txns
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark, shuffles_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture
def orders(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payment_orders AS SELECT * FROM '{folder}/payment_orders.parquet'")
    yield con
    con.close()


def _spent(txns) -> Counter:
    """First in, first out with a queue for each customer and currency: ``(credit, debit) -> amount``."""
    queues, spent = defaultdict(deque), Counter()
    for txn, line, _, direction, amount in sorted(txns, key=lambda t: (t[2], t[0])):
        queue, direction = queues[line], direction.strip(" ").upper()
        if direction == "CR" and amount > 0:
            queue.append([txn, amount])
        while direction == "DR" and amount > 0 and queue:
            part = min(amount, queue[0][1])
            spent[queue[0][0], txn] += part
            amount -= part
            queue[0][1] -= part
            if queue[0][1] == 0:
                queue.popleft()
    return spent


def test_funds_are_traced_as_with_queues(spark, folder):
    txns = duckdb.execute(f"""SELECT DISTINCT TXN_ID, (ID, CURRENCY), TXN_TS, DIRECTION, AMOUNT_MINOR, COUNTERPARTY_ID
                              FROM '{folder}/account_txns.parquet'""").fetchall()
    risky = {r["TXN_ID"] for r in risk_country_counterparty_txns(spark, folder).collect()}
    lines, payees = {t[0]: t[1] for t in txns}, {t[0]: t[5] for t in txns}
    spent = _spent([t[:5] for t in txns])
    expected = [(c, d, *lines[c], n, payees[d]) for (c, d), n in spent.items() if c in risky]
    assert expected
    assert_same_rows([tuple(r) for r in jobs.funds_tracing(spark, folder).collect()], expected)


def test_funds_of_a_busy_customer(spark, monkeypatch):
    # Made-up transactions of one customer, many at one time, with cells of a few rows.
    monkeypatch.setattr(tracing, "ROWS_PER_CELL", 7)
    start = datetime(2024, 1, 1)
    txns = [
        (n, 1, "EUR", start + timedelta(minutes=n * n % 900 // 4 * 4), " cr" if n % 5 in (0, 3) else "DR ", n * 7919 % 60)
        for n in range(400)
    ]
    frame = spark.createDataFrame(
        txns, "TXN_ID bigint, ID bigint, CURRENCY string, TXN_TS timestamp_ntz, DIRECTION string, AMOUNT_MINOR bigint"
    )
    got = tracing.spent_credits(tracing.money_line(frame)).collect()
    got = {(r["credit"]["TXN_ID"], r["debit"]["TXN_ID"]): r["spent_minor"] for r in got}
    expected = _spent([(t[0], t[1:3], *t[3:]) for t in txns])
    assert len(got) > 100 and got == expected
    # Other credits still count as money at hand; a null means that a credit is not of interest.
    traced = F.when(F.col("TXN_ID") % 7 == 0, True)
    got = tracing.spent_credits(tracing.money_line(frame, traced)).collect()
    got = {(r["credit"]["TXN_ID"], r["debit"]["TXN_ID"]): r["spent_minor"] for r in got}
    assert got and got == {pair: n for pair, n in expected.items() if pair[0] % 7 == 0}


def test_copies_are_removed_once_to_trace_funds(spark, small_dir):
    keys = shuffles_of(spark, jobs.funds_tracing, spark, small_dir)
    assert sum("TXN_ID" in k for k in keys) == keys.count("ID, CURRENCY, cell") == 1


def test_round_trips(spark, folder, orders):
    got = jobs.round_trip_transfers(spark, folder)
    expected = rows_of_duck(orders, jobs.ROUND_TRIPS_SQL, got.columns)
    assert expected
    assert_same_rows(rows_of_spark(got), expected)


def test_recurring_payments(spark, folder, orders):
    got = jobs.recurring_payments(spark, folder)
    expected = rows_of_duck(orders, jobs.RECURRING_PAYMENTS_SQL, got.columns)
    assert expected
    assert_same_rows(rows_of_spark(got), expected)


def _cores(links: set[tuple[int, int]], min_core: int) -> dict[int, tuple]:
    """Cores by removing the node with the fewest partners again and again; groups by a search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    left, core, k = {n: set(p) for n, p in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        core[node] = k = max(k, len(left[node]))
        for other in left.pop(node):
            left[other].discard(node)
    group = {}
    for node in sorted(n for n in near if core[n] >= min_core):
        todo = [node] if node not in group else []
        while todo:
            if (n := todo.pop()) not in group:
                group[n] = node
                todo += (p for p in near[n] if core[p] >= min_core)
    return {n: (len(near[n]), core[n], group.get(n)) for n in near}


def test_transfer_cores(spark, folder, orders):
    links = set(orders.execute("SELECT DISTINCT PAYER_ID, PAYEE_ID FROM payment_orders WHERE PAYER_ID <> PAYEE_ID").fetchall())
    got = jobs.transfer_cores(spark, folder).collect()
    expected = _cores(links, 5)
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_cores_of_a_long_chain_and_two_groups(spark):
    # Estimates need many rounds to pass along a chain.
    links = {(n, n + 1) for n in range(30)} | {(a, b) for s in (100, 200) for a in range(s, s + 5) for b in range(s, a)} | {(30, 100)}
    both = [(a, b) for a, b in links] + [(b, a) for a, b in links]
    got = cores.core_groups(spark.createDataFrame(both, "node bigint, partner bigint"), 4).collect()
    assert {r["node"]: (r["partners"], r["core"], r["group_id"]) for r in got} == _cores(links, 4)


def test_empty_tables_give_no_rows(spark, small_dir):
    none = spark.read.parquet(f"{small_dir}/payment_orders.parquet").limit(0)
    assert payments.round_trips(none).isEmpty() and payments.recurring(none, jobs.DEFAULT_AS_OF).isEmpty()
    assert cores.core_groups(spark.createDataFrame([], "node bigint, partner bigint"), 2).isEmpty()
