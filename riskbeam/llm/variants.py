"""Spelling variants of the corpus's own words, found by composing automata.

The words are a finite language with a smallest acceptor. Composed with a
transducer that makes exactly one edit, and with the acceptor again, it accepts
the pairs of words that differ by one inserted, deleted or replaced character.
The composition is divided by the state in which it starts: words that share
their first half meet in the state which that half leads to, and an edit there
changes the rest. For edits in the first half, the second one is shared. So a
task only builds the acceptor behind its states, and no task sees the whole
vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.columns import groups, texts_of
from riskbeam.sources.storage import stored

LETTERS = re.compile(r"[a-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT = 5, 3
# A form must be this many times as frequent as its variant.
RATIO = 2
# Different words that a task counts before it gives them out.
HELD = 1_000_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all whole texts: runs of Latin letters, with A to Z in lower case. Null has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for part in groups(batch, text):
                # Of bytes, only A to Z have a lower case.
                held.update(LETTERS.findall("\n".join(texts_of(part, text)).encode().lower().decode()))
                if len(held) > HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Smallest acceptors of finite languages; states that accept the same rests of words are one.

    Every language is of words of one length, so a state needs no final mark:
    state 0 accepts the empty rest.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self.states: dict[tuple, int] = {(): 0}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def state(self, words: list[str], at: int = 0) -> int:
        """The state that accepts ``words`` (sorted, different) from their character ``at`` on."""
        if len(words[0]) == at:
            return 0
        if len(words) == 1:
            state = 0
            for letter in reversed(words[0][at:]):
                state = self._numbered(((letter, state),))
            return state
        return self._numbered(tuple((a, self.state(list(ws), at + 1)) for a, ws in groupby(words, lambda w: w[at])))

    def _numbered(self, arcs: tuple) -> int:
        state = self.states.get(arcs)
        if state is None:
            state = self.states[arcs] = len(self.arcs)
            self.arcs.append(dict(arcs))
        return state

    def common(self, one: int, other: int) -> list[str]:
        """What both states accept."""
        if not one or not other:
            return [""] if one == other else []
        key = (one, other) if one < other else (other, one)
        found = self.shared.get(key)
        if found is None:
            a, b = self.arcs[one], self.arcs[other]
            found = self.shared[key] = [x + rest for x in a if x in b for rest in self.common(a[x], b[x])]
        return found

    def replaced(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one character."""
        arcs = list(self.arcs[state].items())
        for i, (a, after) in enumerate(arcs):
            for b, other in arcs[i + 1 :]:
                for rest in self.common(after, other):
                    yield a + rest, b + rest
            for x, y in self.replaced(after):
                yield a + x, a + y

    def inserted(self, short: int, long: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word that ``short`` accepts and one of ``long`` that has one character more.

        Of several places where the character may have been inserted, the last
        one counts, so each pair comes once. ``at_end`` allows the end of a word.
        """
        arcs, more = self.arcs[short], self.arcs[long]
        for b, after in more.items():
            if not short:
                if at_end:
                    yield "", b
                continue
            for rest in self.common(short, after):
                if rest[0] != b:
                    yield rest, b + rest
        for a, after in arcs.items():
            if a in more:
                for x, y in self.inserted(after, more[a], at_end):
                    yield a + x, a + y


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for words of ``vocabulary`` (``word``, ``n``; no word twice) one edit apart.

    Each pair comes in both directions, once.
    """
    size = F.length("word")
    # A word meets those of its own length and one more as the short one, those of one less as the long one.
    rows = vocabulary.filter(size > 0).select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
    half = F.floor(F.col("short") / 2).cast("int")
    front = F.struct(F.lit(True).alias("front"), F.substring("word", F.lit(1), half).alias("shared"))
    back = F.struct(F.lit(False).alias("front"), F.substring("word", half + 1 + size - F.col("short"), size).alias("shared"))
    keyed = rows.select("short", F.explode(F.array(front, back)).alias("x"), "word", "n").select("short", "x.*", "word", "n")
    keys = ["short", "front", "shared"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[str, str, int]] = []
        held: list[tuple[str, int]] = []
        last = None

        def pairs() -> None:
            short, front, shared = last
            cut = len(shared)
            counts = {(w[cut:] if front else w[: len(w) - cut]): n for w, n in held}
            own, longer = ([w for w in counts if len(w) == short - cut + more] for more in (0, 1))
            if not own or len(counts) < 2:
                return
            acceptor = Acceptor()
            start = acceptor.state(sorted(own))
            found = list(acceptor.replaced(start))
            if longer:
                found += acceptor.inserted(start, acceptor.state(sorted(longer)), front)
            for x, y in found:
                a, b = (shared + x, shared + y) if front else (x + shared, y + shared)
                out.append((a, b, counts[y]))
                out.append((b, a, counts[x]))

        def rows() -> pa.RecordBatch:
            types = (pa.string(), pa.string(), pa.int64())
            arrays = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["word", "near", "near_n"])

        for batch in batches:
            for *key, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != last:
                    if len(held) > 1:
                        pairs()
                        if len(out) > 100_000:
                            yield rows()
                            out.clear()
                    last, held = key, []
                held.append((word, n))
        if len(held) > 1:
            pairs()
        if out:
            yield rows()

    ordered = keyed.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(compose, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word of ``forms`` (``word``, ``form``), which lead from one to the next without a circle.

    Each round doubles the steps taken. As a form is at least twice as frequent
    as its variant, there are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left")
        moved = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``docs`` (``text``) and the more usual spelling of each, if there is one.

    Words have at least ``min_length`` characters and occur ``min_count`` times.
    The ``form`` of a word is the most frequent of the words one edit away (of
    equally frequent ones the first in code-point order), if that is at least
    ``ratio`` times as frequent; else null. ``root`` is where forms lead in the
    end, the word itself if it has none. Also returns ``n``, ``n_near``, the
    number of words one edit away, and ``form_n``.
    """
    counted = count_words(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    vocabulary = stored(counted, "vocabulary")
    usual = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("usual")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual)
    more = -F.col("usual.n") >= ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(more, F.col("usual.near")).alias("form"), F.when(more, -F.col("usual.n")).alias("form_n"),
    )
    words = stored(words, "spelling-variants")
    roots = follow_forms(words.filter("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
