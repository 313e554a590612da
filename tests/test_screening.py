"""Watchlist screening against plain comparisons of every name with every other."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from riskbeam.functions.names import split_words
from riskbeam.operators import screening
from riskbeam.plans import screening as jobs


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _words(text: str) -> list[str]:
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return re.findall("[a-z0-9]+" if plain.isascii() else r"[^\W_]+", plain)


def _rows(folder: str, sql: str) -> list[tuple]:
    return duckdb.connect().execute(re.sub(r"\{(\w+)\}", rf"'{folder}/\1.parquet'", sql)).fetchall()


def _entries(folder: str) -> dict[int, list[list[str]]]:
    return {
        entry: [w for n in [name, *(aliases or [])] if n is not None and (w := _words(n))]
        for entry, name, aliases in _rows(folder, "SELECT ENTRY_ID, NAME, ALIASES FROM {watchlist}")
    }


def test_parties_are_those_of_an_all_pairs_comparison(spark, small_dir):
    dealings = defaultdict(set)
    for txn, customer, party in _rows(small_dir, "SELECT TXN_ID, ID, COUNTERPARTY_ID FROM {account_txns}"):
        dealings[party].add((txn, customer))
    names = _rows(small_dir, "SELECT DISTINCT * FROM {counterparty_names} WHERE NAME IS NOT NULL")
    expected = {}
    for entry, listed in _entries(small_dir).items():
        for party, name in names:
            a = " ".join(sorted(_words(name)))
            for b in (" ".join(sorted(w)) for w in listed):
                most = max(len(a), len(b)) // 8
                if a and party in dealings and abs(len(a) - len(b)) <= most and (n := _edits(a, b)) <= most:
                    txns = dealings[party]
                    n = min(n, expected.get((party, entry), (n,))[0])
                    expected[party, entry] = (n, len(txns), len({c for _, c in txns}))
    got = jobs.counterparty_name_screening(spark, small_dir).collect()
    assert expected and len(got) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def test_similar_names_of_every_length(spark):
    # Made-up names: each length from 1 to 60 with up to four edits, and a long one.
    texts = {"abcdefghij"[i % 7:] * 7 for i in range(7)} | {"qwertzuiopasdfghjklyxcvbnm" * 20}
    listed = {t[:n] for t in texts for n in (*range(1, 60, 3), 400)}
    forms = listed | {
        f"{t[:at]}{new}{t[at + gone:]}"
        for t in listed for at in (0, len(t) // 2, len(t)) for new, gone in (("x", 0), ("", 1), ("é", 1), ("", 3), ("yz", 1))
    } - {""}
    got = screening.similar_names(
        spark.createDataFrame([(f,) for f in forms], "form string"),
        spark.createDataFrame([(t,) for t in listed], "listed string"),
    )
    near = [(a, b, max(len(a), len(b)) // 8) for a in forms for b in listed]
    near = [(a, b, k) for a, b, k in near if abs(len(a) - len(b)) <= k]
    expected = {(a, b, n) for a, b, k in near if (n := 0 if a == b else _edits(a, b)) <= k}
    assert {tuple(r) for r in got.distinct().collect()} == expected


def test_a_long_list_is_sent_in_parts(spark, monkeypatch):
    names = ["ann lee", "anna leeds", "anna leed", "bo", "carl otto von stein", "carl oto von stein", "x" * 50, "x" * 49 + "y"]
    forms = spark.createDataFrame([(n,) for n in names], "form string")

    def found():
        return {tuple(row) for row in screening.similar_names(forms, forms.withColumnRenamed("form", "listed")).collect()}

    whole = found()
    assert {("anna leed", "anna leeds", 1), ("carl oto von stein", "carl otto von stein", 1)} < whole
    monkeypatch.setattr(screening, "MOST_SENT", 4)
    assert screening._parts({3: 2, 5: 2, 6: 9, 8: 1}) == [[3, 5], [6], [8]]
    assert found() == whole


def test_mentions_are_those_of_a_plain_search(spark, small_dir):
    texts = _rows(small_dir, """SELECT 'txn', TXN_ID, REMARKS FROM {account_txns} WHERE REMARKS IS NOT NULL UNION
                                SELECT 'order', ORDER_ID, DETAILS FROM {payment_orders} WHERE DETAILS IS NOT NULL""")
    entries = {e: {f" {' '.join(w)} " for w in listed} for e, listed in _entries(small_dir).items()}
    expected = set()
    for source, record, text in texts:
        text = f" {' '.join(_words(text))} "
        found = ((e, sum(n in text for n in names)) for e, names in entries.items())
        expected |= {(source, record, e, n) for e, n in found if n}
    got = jobs.watchlist_mentions(spark, small_dir).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_mentions_with_nulls_repeats_and_one_word(spark):
    watchlist = spark.createDataFrame(
        [(1, "Ann", None), (2, None, ["Ann Lee", None, "ANN-LEE", "..."]), (3, "Lee Ann Lee", [])],
        "ENTRY_ID bigint, NAME string, ALIASES array<string>",
    )
    texts = [("t", 1, "to ANN  lée, ann lee"), ("t", 1, "to ANN  lée, ann lee"), ("t", 2, None), ("t", 3, ""), ("t", 4, "Annlee")]
    got = screening.mentions(spark.createDataFrame(texts, "source string, record_id bigint, text string"), watchlist)
    assert {tuple(r) for r in got.collect()} == {("t", 1, 1, 1), ("t", 1, 2, 1), ("t", 1, 3, 1)}


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_words_hold_letters_and_digits_only(text):
    for word in split_words(text):
        assert word and all(unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" for c in word)


def test_an_empty_watchlist_finds_nobody(spark, small_dir):
    txns, names, watchlist = (
        spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("account_txns", "counterparty_names", "watchlist")
    )
    assert screening.screen_counterparties(txns, names, watchlist.limit(0)).isEmpty()
    texts = spark.createDataFrame([("t", 1, "to Ann")], "source string, record_id bigint, text string")
    assert screening.mentions(texts, watchlist.limit(0)).isEmpty()
