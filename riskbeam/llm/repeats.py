"""Passages that occur more than once, found with a Burrows-Wheeler transform built column by column.

A string of 200 bytes that occurs twice holds the same *anchor* both times: of
its 32-byte pieces, the one with the smallest hash. Text around anchors that
occur once cannot repeat and is left out. The rest is lined up by anchor, and
each task builds the order of its strings one column at a time: every round
adds one byte of each string, re-sorts the strings by what they end with (the
positional form of the transform; Durbin, 2014) and updates the length that
neighbours have in common. Neighbours with 200 bytes in common are repeats.
Columns lie in files that are written and read in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, texts_of, with_columns
from riskbeam.sources.storage import stored

LENGTH = 200
PIECE = 32
# Bytes whose anchors are found at once; places there take the low 24 bits of a number.
HELD = 1 << 22
PLACE = np.uint64((1 << 24) - 1)
# Strings that one task lines up, and the most with one anchor that it may have to: some 100 MB of
# memory, and 400 MB in files.
PER_TASK, MOST = 200_000, 1_000_000
ABSENT = 0xFF  # a byte that UTF-8 never has
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the 32 bytes from each place on."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] | words[size:] << np.uint64(8 * size)
    count = len(data) - PIECE + 1
    mixed = sum(words[8 * i : 8 * i + count] * f for i, f in enumerate(FACTORS))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def anchors(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of every string of ``length`` bytes in texts laid end to end: ``hash``, ``begin``, ``lead``, ``size``.

    Strings that start next to each other mostly share their anchor; one row
    stands for such a run, which spans ``size`` bytes from ``begin`` and has
    its anchor ``lead`` bytes further on. No string crosses the end of a text.
    """
    count = len(data) - length + 1
    if count <= 0:
        none = np.array([], np.int64)
        return none, none, none, none
    hashes = _hashes(data)
    least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)  # of equals, the first
    wide, wanted = 1, length - PIECE + 1
    while wide * 2 <= wanted:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:count], least[wanted - wide : wanted - wide + count])
    at = (least & PLACE).astype(np.int64)
    starts = np.arange(count)
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[text]
    first = inside & np.append(True, (at[1:] != at[:-1]) | ~inside[:-1])
    begin = np.flatnonzero(first)
    last = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True))
    return hashes[at[begin]].view(np.int64), begin, at[begin] - begin, last - begin + length


def _anchors_of(texts: list[str], length: int) -> list[list]:
    """For each text the lists ``hash``, ``begin``, ``lead`` and ``size`` of its anchors."""
    found: list[list[list]] = [[[], [], [], []] for _ in texts]
    held: list[tuple[int, int, bytes]] = []  # text, place in it, bytes

    def add() -> None:
        data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
        ends = np.cumsum([len(part) for _, _, part in held])
        columns = anchors(data, ends, length)
        edges = np.searchsorted(columns[1], np.append(0, ends))
        for (text, place, part), end, a, b in zip(held, ends.tolist(), edges[:-1], edges[1:], strict=True):
            for i, column in enumerate(columns):
                values = column[a:b] + (place - end + len(part) if i == 1 else 0)
                found[text][i].append(values)
        held.clear()

    size = 0
    for i, text in enumerate(texts):
        data = text.encode()
        for place in range(0, max(len(data) - length + 1, 0), HELD):
            held.append((i, place, data[place : place + HELD + length - 1]))
            size += len(held[-1][2])
            if size >= HELD:
                add()
                size = 0
    if held:
        add()
    return [[np.concatenate(x) if x else np.array([], np.int64) for x in column] for column in zip(*found, strict=True)]


def repeated_spans(columns: Iterator[np.ndarray], count: int, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The first and last column from which each of ``count`` strings has ``length`` bytes that another has there, too.

    ``columns`` gives one byte of each string at a time. Strings are kept in
    order of their text read backwards from the current column, with the number
    of bytes that each has in common with the one before. -1: no repeat.
    """
    order, common = np.arange(count), np.zeros(count + 1, np.int16)
    first, last = np.full(count, -1, np.int16), np.full(count, -1, np.int16)
    for column, codes in enumerate(columns):
        codes = codes[order]
        moved = np.argsort(codes, kind="stable")
        order, codes = order[moved], codes[moved]
        updated = np.zeros(count + 1, np.int16)
        same = np.flatnonzero((codes[1:] == codes[:-1]) & (codes[1:] != ABSENT)) + 1
        updated[same] = _least(common, moved[same - 1] + 1, moved[same]) + 1
        common = updated
        if column >= length - 1:
            repeats = order[np.maximum(common[:-1], common[1:]) >= length]
            first[repeats] = np.where(first[repeats] < 0, column - length + 1, first[repeats])
            last[repeats] = column - length + 1
    return first, last


def _least(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from each ``begin`` to ``end``, both included."""
    out = values[end]
    wide = np.flatnonzero(end > begin)
    size, level = 1, values
    while len(wide):
        level = np.minimum(level[:-size], level[size:])  # of the next 2 * size values
        size *= 2
        now = end[wide] - begin[wide] + 1 < 2 * size
        chosen = wide[now]
        out[chosen] = np.minimum(level[begin[chosen]], level[end[chosen] - size + 1])
        wide = wide[~now]
    return out


def _line_up(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated part of each string of one task (``doc``, ``text``, ``begin``, ``lead``, ``bytes``)."""
    anchor = length - PIECE  # the column of every string's anchor
    width, places, count = anchor + length, [], 0
    with ExitStack() as stack:
        files = [stack.enter_context(TemporaryFile()) for _ in range(width)]
        for batch in batches:
            if not batch.num_rows:
                continue
            lead, data = batch.column(3).to_numpy(), batch.column(4)
            sizes = np.diff(np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1])
            table = np.full((len(data), width), ABSENT, np.uint8)
            begin = np.repeat(np.arange(len(data)) * width + anchor - lead, sizes)
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            table.reshape(-1)[begin + inner] = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
            for file, column in zip(files, table.T, strict=True):
                file.write(column.tobytes())
            places.append(batch.select([0, 1, 2, 3]))
            count += len(data)
        if not count:
            return

        def columns() -> Iterator[np.ndarray]:
            for file in files:
                file.seek(0)
                yield np.frombuffer(file.read(), np.uint8)

        first, last = repeated_spans(columns(), count, length)
    where = pa.Table.from_batches(places).combine_chunks()
    found = np.flatnonzero(first >= 0)
    where = where.take(pa.array(found))
    zero = where["begin"].to_numpy() + where["lead"].to_numpy() - anchor  # the place of column 0 in the text
    spans = [where["doc"], where["text"], pa.array(zero + first[found]), pa.array(zero + last[found] + length)]
    yield from pa.table(spans, names=["doc", "text", "begin", "end"]).to_batches()


def repeated_passages(docs: DataFrame, length: int = LENGTH, most: int = MOST) -> DataFrame:
    """``doc``, ``text`` (a row's key, see :func:`_keyed`), ``begin`` and ``end`` of bytes that occur elsewhere, too.

    Covers exactly the bytes in strings of ``length`` bytes that also start at
    another place of any text, the same one included. Passages may overlap.
    Strings around an anchor that occurs more than ``most`` times are counted
    instead of lined up.
    """
    keyed = _keyed(docs)
    arrays = "hash array<bigint>, begin array<bigint>, lead array<bigint>, size array<bigint>"
    found = with_columns(keyed, arrays, lambda: lambda batch: _anchors_of(texts_of(batch, "body"), length), "body")
    rows = stored(
        found.select("doc", "text", F.explode(F.arrays_zip("hash", "begin", "lead", "size")).alias("x")).select(
            "doc", "text", "x.hash", *(F.col(f"x.{c}").cast("int").alias(c) for c in ("begin", "lead", "size"))
        ),
        "anchors",
    )
    often = (F.col("count") > most).alias("frequent")
    again = stored(rows.groupBy("hash").count().filter("count > 1").select("hash", often), "repeated-anchors")
    string = F.struct("hash", "frequent", "begin", "lead", "size")
    wanted = rows.join(again, "hash").groupBy("doc", "text").agg(F.collect_list(string).alias("at"))
    wanted = stored(wanted, "anchored-strings")
    tasks = max(1, -(-(wanted.agg(F.sum(F.size("at"))).first()[0] or 0) // PER_TASK))
    cut = (
        keyed.withColumn("body", F.col("body").cast("binary"))
        .join(wanted, ["doc", "text"])
        .select("doc", "text", "body", F.explode("at").alias("x"))
        .select("x.*", "doc", "text", F.substring("body", F.col("x.begin") + 1, F.col("x.size")).alias("bytes"))
    )
    usual = cut.filter(~F.col("frequent")).repartition(tasks, "hash").select("doc", "text", "begin", "lead", "bytes")
    found = usual.mapInArrow(lambda batches: _line_up(batches, length), "doc bigint, text bigint, begin int, end int")
    if again.filter("frequent").isEmpty():
        return found
    return found.unionByName(_by_count(cut.filter("frequent"), length))


def _by_count(strings: DataFrame, length: int) -> DataFrame:
    """The repeated parts of strings whose anchor is too frequent for one task.

    Every string of ``length`` bytes gets a 128-bit code, and codes are counted.
    Equal ones add up on each executor first, so nothing meets in one task.
    """
    part = F.substring("bytes", F.col("i") + 1, F.lit(length))
    codes = strings.select(
        "doc", "text", "begin", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("i"), "bytes"
    ).select("doc", "text", "begin", "i", F.xxhash64(part).alias("x"), F.xxhash64(F.lit(1), part).alias("y"))
    again = stored(codes.groupBy("x", "y").count().filter("count > 1").select("x", "y"), "repeated-codes")
    runs = codes.join(again, ["x", "y"]).groupBy("doc", "text", "begin").agg(F.min("i").alias("a"), F.max("i").alias("b"))
    # Both ends hold the anchor, and so does all that lies between.
    begin, end = F.col("begin") + F.col("a"), F.col("begin") + F.col("b") + length
    return runs.select("doc", "text", begin.alias("begin"), end.alias("end"))


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc`` and ``text``, two numbers that tell rows apart by id and content, and the text as ``body``."""
    body = F.coalesce("text", F.lit(""))
    doc = F.coalesce("doc_id", F.lit(0)).alias("doc")
    return docs.select(*more, doc, F.xxhash64("doc_id", body).alias("text"), body.alias("body"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, most: int = MOST) -> DataFrame:
    """``doc_id``, ``spans`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are the maximal runs of bytes (``begin``, ``end``) that occur
    elsewhere in strings of ``length`` bytes, judged on the texts as given;
    ``kept`` is what is left without them, as bytes, because a run may begin
    inside a character. A null text is empty. A row that occurs twice repeats itself.
    """
    passages = repeated_passages(docs, length, most).groupBy("doc", "text")
    passages = stored(passages.agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("found")), "repeats")
    joined = _keyed(docs, "doc_id").join(passages, ["doc", "text"], "left").select("doc_id", "body", "found")

    def make():
        def cut(batch: pa.RecordBatch) -> list[list]:
            runs, kept = [], []
            for text, found in zip(texts_of(batch, "body"), batch.column("found").to_pylist(), strict=True):
                spans: list[dict[str, int]] = []
                for span in found or []:
                    if spans and span["begin"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                data, edges = text.encode(), [0, *(x for s in spans for x in (s["begin"], s["end"])), None]
                runs.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            return [runs, kept]

        return cut

    added = "spans array<struct<begin:int,end:int>>, kept binary"
    return with_columns(joined, added, make, "body").select("doc_id", "spans", "kept")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats text from anywhere in the corpus, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["begin"])
    return remove_repeats(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
