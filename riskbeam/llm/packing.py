"""Token sequences of fixed length, packed by best fit in a tree of rounds."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskbeam.llm.columns import documents
from riskbeam.llm.encoding import encode_texts
from riskbeam.sources.storage import stored

CAPACITY = 2048
# Items that one task packs: enough that a larger choice would hardly fit better.
PER_TASK = 500_000
# Bins at least this full are done; the others are items of the next round.
FULL = 0.98


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, longest items first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # rooms has bit r set if a bin has room for r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item] = chosen
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Bins of one task's items; an item is a list of pieces, and so is a bin."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    lengths = table["filled"].to_numpy()
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    pieces = table["pieces"].combine_chunks().take(pa.array(order))
    ends = np.append(np.flatnonzero(np.diff(bins[order])) + 1, len(order))
    offsets = pieces.offsets.to_numpy()[np.append(0, ends)]
    filled = np.bincount(bins, lengths).astype(np.int64)
    packed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.values, type=table["pieces"].type)
    yield from pa.table([packed, pa.array(filled)], names=["pieces", "filled"]).to_batches(max_chunksize=1024)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each piece, with its bin and its place there."""
    for batch in batches:
        pieces, sequence = batch.column(0), batch.column(1).to_numpy()
        counts = np.diff(pieces.offsets.to_numpy())
        flat = pieces.flatten()
        columns = flat.flatten()
        lengths = columns[flat.type.get_field_index("length")].to_numpy()
        begins = np.cumsum(lengths) - lengths
        first = np.cumsum(counts) - counts
        offset = begins - np.repeat(begins[first], counts)
        names = [*(f.name for f in flat.type), "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.repeat(sequence, counts)), pa.array(offset)], names=names)


def pack(items: DataFrame, capacity: int = CAPACITY, per_task: int = PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, which have a ``length`` from 1 to ``capacity``.

    Items of one sequence follow each other without gaps and fill at most
    ``capacity``. Each task packs some ``per_task`` items by best fit. Nearly full
    bins are done. The others go up a tree of rounds as items, where those of
    several tasks meet, until one task packs all that are left, or a round saves
    less than one bin in a hundred. So a task never has more than ``per_task``
    items. ``items`` is read twice and should be a stored table.
    """
    bins = items.select(F.array(F.struct(*items.columns)).alias("pieces"), F.col("length").cast("bigint").alias("filled"))
    done, schema, count = [], bins.schema, items.count()
    while True:
        tasks = max(1, -(-count // per_task))
        packed = stored(
            bins.repartition(tasks).mapInArrow(lambda batches: _pack(batches, capacity), schema), "packed-bins"
        )
        if tasks == 1 or packed.count() > 0.99 * count:
            done.append(packed)
            break
        done.append(packed.filter(F.col("filled") >= FULL * capacity))
        bins = packed.filter(F.col("filled") < FULL * capacity)
        count = bins.count()
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    out = StructType([*items.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return every.select("pieces", F.monotonically_increasing_id().alias("sequence_id")).mapInArrow(_place, out)


def cut_pieces(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut the ``ids`` of each row into pieces of ``capacity`` ids; the first one takes what is over.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and the piece's own ``ids``.
    """
    total = (F.octet_length("ids") / 4).cast("bigint")
    pieces = F.ceil(F.col("total") / F.lit(capacity))
    over = F.col("total") - (pieces - 1) * capacity
    begin = F.when(F.col("piece") == 0, 0).otherwise(F.col("over") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("over")).otherwise(capacity)
    return (
        encoded.select("doc_id", "ids", total.alias("total"))
        .select("doc_id", "ids", over.alias("over"), F.explode(F.sequence(F.lit(0), (pieces - 1).cast("int"))).alias("piece"))
        .select("doc_id", "piece", begin.cast("bigint").alias("start"), length.cast("bigint").alias("length"), "ids")
        .withColumn("ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
    )


def pack_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY) -> DataFrame:
    """Where the pieces of ``docs`` (``doc_id``, ``text``) go in sequences of ``capacity`` tokens.

    Each document is its ids by ``tokenizer`` and the id ``end`` (so a null or
    empty text still has one token), cut as :func:`cut_pieces` says. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; :func:`sequence_ids` puts the ids themselves together.
    """
    pieces = cut_pieces(encode_texts(docs.select("doc_id", "text"), tokenizer, end, keep_text=False), capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(digests, "document-pieces"), capacity)


def sequence_ids(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence, from placed pieces and the same pieces with their ``ids``.

    Documents that were packed more than once may be there once or more in ``pieces``.
    """
    pieces = pieces.select("doc_id", "piece", "ids").dropDuplicates(["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    found = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    return found.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, tables_dir, "doc_id", "text"), tokenizer, end=0)
