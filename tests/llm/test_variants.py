"""Spelling variants: pairs one edit apart against all pairs, forms and roots. The words are made up."""

from __future__ import annotations

import random

from riskbeam.llm.variants import near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_all_pairs_one_edit_apart_are_found(spark):
    random.seed(3)
    words = {"".join(random.choices("aabcé", k=random.randint(1, 7))) for _ in range(1500)}
    df = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n bigint").repartition(5)
    got = [(r.word, r.near) for r in near_words(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_lead_to_the_most_usual_spelling(spark):
    counts = {"colours": 40, "colors": 12, "color": 5, "colour": 20, "colovr": 3, "distant": 9, "rare": 50, "dìstant": 4}
    rows = [(i, f"{word.upper() if i % 2 and word.isascii() else word}, ", 1) for word, n in counts.items() for i in range(n)]
    rows += [(None, None, 1), (1, "", None), (2, "12 _ !", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word int").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == {
        "colours": (None, "colours", 40, 2, None),
        "colour": ("colours", "colours", 20, 3, 40),
        "colors": ("colours", "colours", 12, 2, 40),
        "color": ("colour", "colours", 5, 3, 20),
        "colovr": ("colour", "colours", 3, 2, 20),
        "distant": (None, "distant", 9, 1, None),
        "dìstant": ("distant", "distant", 4, 1, 9),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
