"""Token ids in wavelet matrices: compressed files that can be searched as they are.

A wavelet matrix (Claude and Navarro, 2012) keeps a sequence as planes of bits,
the highest bit first; after each plane the sequence is divided stably by that
bit. With counts of the ones so far beside each plane, any token can be read,
counted or found without unpacking the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, groups, texts_of
from riskbeam.llm.encoding import encoder_of
from riskbeam.sources.storage import new_work_dir

# Tokens of one block, the unit that is read and searched at once. A longer document has a longer block.
BLOCK_TOKENS = 1 << 20
# Bytes of a plane between two of its counts.
STRIDE = 64
BITS_SET = np.array([i.bit_count() for i in range(256)], np.uint8)
FILE_SCHEMA = (
    "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, tokens bigint, "
    "width int, zeros array<bigint>, planes binary"
)


@dataclass
class WaveletMatrix:
    """``size`` tokens as ``planes`` (one row of packed bits for each bit of a token) and the zeros in each."""

    size: int
    planes: np.ndarray
    zeros: np.ndarray

    def __post_init__(self):
        ones = np.zeros((len(self.planes), 1), np.int64)
        if self.size:
            strides = np.arange(0, self.planes.shape[1], STRIDE)
            ones = np.add.reduceat(BITS_SET[self.planes], strides, axis=1, dtype=np.int64)
        self.before = np.cumsum(ones, axis=1) - ones

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        width = max(int(tokens.max()).bit_length(), 1) if len(tokens) else 1
        planes, zeros = np.zeros((width, -(-len(tokens) // 8)), np.uint8), np.zeros(width, np.int64)
        for plane in range(width):
            ones = (tokens >> (width - 1 - plane) & 1).astype(bool)
            planes[plane] = np.packbits(ones)
            tokens = np.concatenate([tokens[~ones], tokens[ones]])
            zeros[plane] = len(tokens) - int(ones.sum())
        return cls(len(tokens), planes, zeros)

    def _ones(self, plane: int, end: int) -> int:
        """The ones among the first ``end`` bits of a plane."""
        at, rest = divmod(end, 8)
        counted = min(at // STRIDE, self.before.shape[1] - 1)
        count = int(self.before[plane, counted]) + int(BITS_SET[self.planes[plane, counted * STRIDE : at]].sum())
        return count + (int(self.planes[plane, at]) >> (8 - rest)).bit_count() if rest else count

    def access(self, at: int) -> int:
        """The token at place ``at``."""
        token = 0
        for plane, zeros in enumerate(self.zeros.tolist()):
            ones = self._ones(plane, at)
            bit = self._ones(plane, at + 1) - ones
            at = zeros + ones if bit else at - ones
            token = token * 2 + bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        begin = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros.tolist()):
            first, last = self._ones(plane, begin), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                begin, end = zeros + first, zeros + last
            else:
                begin, end = begin - first, end - last
        return begin, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end`` (default: anywhere)."""
        begin, stop = self._range(token, self.size if end is None else end)
        return stop - begin

    def select(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` (from 0) of ``token``."""
        begin, end = self._range(token, self.size)
        if not 0 <= number < end - begin:
            raise IndexError(f"token {token} occurs {end - begin} times")
        at = begin + number
        for plane in range(len(self.planes) - 1, -1, -1):
            zeros = int(self.zeros[plane])
            one = at >= zeros
            wanted, low, high = (at - zeros if one else at), 0, self.size - 1
            while low < high:  # the first place with more than ``wanted`` such bits up to and including it
                middle = (low + high) // 2
                ones = self._ones(plane, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order: the divisions by each bit are undone, the last one first."""
        tokens = np.zeros(self.size, np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.size).astype(bool)
            zeros, before = int(self.zeros[plane]), np.empty_like(tokens)
            before[~ones] = tokens[:zeros]
            before[ones] = tokens[zeros:] | np.uint32(1 << (len(self.planes) - 1 - plane))
            tokens = before
        return tokens


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[tuple[int | None, bytes]]:
    """Each row's ``doc_id`` and ids."""
    encoder, last = encoder_of(tokenizer), end.to_bytes(4, "little")
    for batch in batches:
        for part in groups(batch):
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts_of(part)), strict=True):
                yield doc, ids + last


def _blocks(rows: Iterator[tuple[int | None, bytes]], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents, in the order of the rows."""
    shard, block = TaskContext.get().partitionId(), 0
    ids: list[bytes] = []
    docs: list[int | None] = []

    def row() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
        values = [shard, block, docs, [len(x) // 4 for x in ids], matrix.size, len(matrix.planes), matrix.zeros.tolist()]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.list_(pa.int64())]
        arrays = [pa.array([v], k) for v, k in zip(values, kinds, strict=True)]
        names = ["shard", "block", "doc_ids", "lengths", "tokens", "width", "zeros", "planes"]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([matrix.planes.tobytes()], pa.binary())], names=names)

    held = 0
    for doc, tokens in rows:
        if held and held + len(tokens) // 4 > size:
            yield row()
            ids, docs, held, block = [], [], 0, block + 1
        ids.append(tokens)
        docs.append(doc)
        held += len(tokens) // 4
    if ids:
        yield row()


def matrix_of(row) -> WaveletMatrix:
    """The wavelet matrix of a stored row (or of anything with its ``tokens``, ``width``, ``zeros``, ``planes``)."""
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["width"], -1)
    return WaveletMatrix(row["tokens"], planes, np.array(row["zeros"], np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, block: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids to ``path`` in ascending order of ``doc_id``.

    Every shard, a range of documents, is one Parquet file of wavelet matrices
    with the ids and lengths of their documents; ``end`` closes each document.
    Spark's own writer commits the files, so a repeated task leaves no second
    copy. A null ``doc_id`` comes first; a null text has only ``end``.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda rows: _blocks(_encoded(rows, tokenizer, end), block), FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``n_tokens``, ``ids``, and where it lies (``shard``, ``block``, ``at``)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = matrix_of(block).tokens().astype("<u4").tobytes()
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                place = [pa.array(np.full(len(ids), block[x], np.int32)) for x in ("shard", "block")]
                columns = [pa.array(block["doc_ids"], pa.int64()), *place, pa.array(ends - lengths), pa.array(lengths)]
                names = ["doc_id", "shard", "block", "at", "n_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=names)

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    return files.mapInArrow(unpack, "doc_id bigint, shard int, block int, at bigint, n_tokens bigint, ids binary")


def with_starts(stored_docs: DataFrame, path: str) -> DataFrame:
    """Replace ``shard``, ``block`` and ``at`` by ``start``, the number of ids of all documents before this one.

    The table is joined with the files' token counts, so it should not carry ``ids`` any more.
    """
    files = stored_docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path)
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    blocks = files.select("shard", "block", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("_inside"))
    shards = files.groupBy("shard").agg(F.sum("tokens").alias("_n"))
    shards = shards.select("shard", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_earlier"))
    found = stored_docs.join(blocks, ["shard", "block"]).join(shards, "shard")
    return found.withColumn("start", F.col("_earlier") + F.col("_inside") + F.col("at")).drop(
        "shard", "block", "at", "_inside", "_earlier"
    )


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and give place, length and checksum of each."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, tables_dir, "doc_id", "text"), path, tokenizer, end=1)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")
