"""Runs of words that repeat with a period, found with string synchronising sets.

At every scale of 4, 8, 16, ... words, a hash selects positions of a text by
nothing but the words around them (Kempa and Kociumaka, 2019). In a stretch that
repeats every q words the same positions are therefore selected q words further
on, and two that follow each other with equal surroundings propose q as a
period. Where a text repeats every one to three words, positions are left out at
larger scales; those stretches are found by comparing the words directly.
Proposed periods are checked word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.columns import texts_of, with_columns

# A run has at least this many periods, and this many words.
PERIODS, WORDS = 4, 6
# The smallest scale. Shorter periods are found directly.
BASE = 4
NONE = np.uint64(2**64 - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _short_periods(words: np.ndarray) -> tuple[list[tuple[int, int, int]], list[np.ndarray]]:
    """Runs (``begin``, ``end``, ``period``) with periods below ``BASE``; and for each, how far it holds from each word on."""
    runs, reach = [], []
    for period in range(1, BASE):
        same = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2] + period
        long = ends - begins >= max(WORDS, PERIODS * period)
        runs += [(b, e, period) for b, e in zip(begins[long].tolist(), ends[long].tolist(), strict=True)]
        at = np.arange(len(words))
        stop = np.where(np.append(same, np.zeros(min(period, len(words)), bool)), len(words), at)
        reach.append(np.minimum.accumulate(stop[::-1])[::-1] - at + period)
    return runs, reach


def _selected(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own hash, or that ``scale`` further on, is the smallest from here to there."""
    least, wide = hashes, 1
    while wide < scale:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:-1], least[1:])
    here = hashes[: len(least)]
    return np.flatnonzero((least < NONE) & ((least == here) | (least == hashes[scale : scale + len(least)])))


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""

    def matching(left: np.ndarray, right: np.ndarray) -> int:
        done, step = 0, 64
        while done < len(left):
            differ = np.flatnonzero(left[done : done + step] != right[done : done + step])
            if len(differ):
                return done + int(differ[0])
            done, step = done + step, 2 * step
        return len(left)

    after = matching(words[at : len(words) - period], words[at + period :])
    before = matching(words[:at][::-1], words[period : at + period][::-1])
    return at - before, at + after + period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``begin``, ``length`` and smallest ``period`` of all runs in each text, given as numbers of words.

    A run can't be longer without losing its period. Runs come in order of
    their first word, then period.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Equal words of two texts differ here, so nothing repeats across texts.
    words = np.concatenate(texts).astype(np.uint64) + (owner.astype(np.uint64) << np.uint64(32))
    runs, reach = _short_periods(words)
    origin = np.arange(len(words))  # where the words still looked at are among all words
    hashes, scale = _mixed(words * FACTOR), 1
    longest: dict[tuple[int, int], int] = {(b, e): p for b, e, p in reversed(runs)}
    while len(words) >= PERIODS * scale:
        if scale >= BASE:
            wanted = hashes.copy()
            for period in range(1, min(BASE - 1, scale // 3) + 1):
                wanted[reach[period - 1][: len(hashes)] >= scale] = NONE
            chosen = _selected(wanted, scale)
        doubled = _mixed(hashes[:-scale] * FACTOR + hashes[scale:])  # of twice as many words
        if scale >= BASE:
            chosen = chosen[chosen < len(doubled)]
            around = doubled[chosen]
            order = np.argsort(around, kind="stable")
            again = np.flatnonzero(around[order[1:]] == around[order[:-1]])
            at, period = chosen[order[again]], chosen[order[again + 1]] - chosen[order[again]]
            _check(words, doubled, scale, at, period, origin, longest)
            # Only a text with equal surroundings here can have some at a larger scale.
            alive = np.zeros(len(texts), bool)
            alive[owner[at]] = True
            stays = alive[owner]
            if not stays.any():
                break
            if stays.mean() < 0.7:
                padded = np.append(doubled, np.zeros(len(words) - len(doubled), np.uint64))
                words, owner, origin, doubled = words[stays], owner[stays], origin[stays], padded[stays]
                reach = [r[stays] for r in reach]
                doubled = doubled[: max(len(words) - 2 * scale + 1, 0)]
        hashes, scale = doubled, 2 * scale
    for (begin, end), period in longest.items():
        text = int(np.searchsorted(first, begin, side="right")) - 1
        found[text].append((begin - int(first[text]), end - begin, period))
    return [sorted(x, key=lambda run: (run[0], run[2])) for x in found]


def _check(words, doubled, scale: int, at, period, origin, longest: dict[tuple[int, int], int]) -> None:
    """Add the runs among proposed periods (``period`` at position ``at``), those that belong to this scale."""
    fits = (period >= scale) & (period < 2 * scale) & (at + 3 * period - 2 * scale < len(doubled))
    at, period = at[fits], period[fits]
    further = at + 2 * period - 2 * scale
    same = doubled[further] == doubled[further + period]
    at, period = at[same], period[same]
    done: dict[int, int] = {}  # where the last run of a period ends
    for place, q in sorted(zip(at.tolist(), period.tolist(), strict=True)):
        if place + q < done.get(q, 0):
            continue
        begin, end = _extended(words, place, q)
        done[q] = end
        if end - begin >= PERIODS * q:
            key = int(origin[begin]), int(origin[end - 1]) + 1
            longest[key] = min(q, longest.get(key, q))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run has after its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for begin, length, period in runs:
        change[begin + period] += 1
        change[begin + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to ``docs``.

    ``runs`` holds the ``start`` (a word's number), ``length`` and smallest
    ``period`` of every stretch that repeats itself at least four times and has
    six words. ``collapsed`` is the text with each run cut to its first period.
    Words are anything but ASCII white space. A null text has none. Columns
    of these names are replaced; each row stands for itself.
    """

    def make():
        def find(batch: pa.RecordBatch) -> list[list]:
            words = [t.encode().split() for t in texts_of(batch, text)]
            numbers: dict[bytes, int] = {}
            coded = [np.array([numbers.setdefault(w, len(numbers)) for w in ws], np.int64) for ws in words]
            runs = find_runs(coded)
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in of] for of in runs]
            short = [collapsed(ws, of).decode() for ws, of in zip(words, runs, strict=True)]
            return [[len(ws) for ws in words], named, short]

        return find

    added = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return with_columns(docs, added, make, text)


def run_figures(found: DataFrame) -> DataFrame:
    """``doc_id`` and the figures of its ``runs``: their number, the longest one, and checksums of runs and collapsed text.

    Of equally long runs the first counts, then that with the shortest period.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"], r["length"]))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
