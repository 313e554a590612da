"""Conversations as token ids, with a mask of the tokens that a model learns to say.

A conversation is rendered whole and encoded once. The places where assistant
texts begin and end are then looked up among the places of the tokens by binary
search, so the mask needs no second encoding and can't drift from the ids.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three marks are single
tokens that nothing else gives, because texts and roles have them escaped: a
backslash goes between ``<`` and ``|``, and one more where there are some
already. So a text that contains marks stays text, and comes back as it was.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.encoding import DIVIDED, LONG_SPACE
from riskbeam.sources.storage import stored

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNT = "assistant"
# Turns with numbers from one multiple of this to the next are one part of a conversation, rendered and encoded together.
TURNS = 1024
# Bytes of text after which a part is cut at the next turn, and those held before rows are given out.
PART_BYTES, HELD_BYTES = 1 << 24, 1 << 22
# Conversation ids, of those in several parts, that may go to every task.
FEW = 100_000


def escaped(text: str) -> str:
    """The text without anything that reads like a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


@dataclass
class Formatted:
    """One part of a conversation: its ids, 1 or 0 for each id to learn or not, and its length in characters."""

    ids: np.ndarray
    learnt: np.ndarray
    chars: int


class ChatEncoder:
    """Formats turns with a file of ranked byte sequences; the marks take the ids after the last rank."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        first = max(self.ranks.values()) + 1
        self.marks = {mark: first + i for i, mark in enumerate(MARKS)}
        self.encoding = tiktoken.Encoding("chat", pat_str=DIVIDED, mergeable_ranks=self.ranks, special_tokens=self.marks)
        self.sizes = np.zeros(first + len(MARKS), np.int64)
        for token, rank in [*self.ranks.items(), *self.marks.items()]:
            self.sizes[rank] = len(token)

    def _encode(self, text: str) -> np.ndarray:
        if len(text) < 100_000 or not LONG_SPACE.search(text):
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        # The library can't divide a text with so much white space; that white space is a piece of its own here,
        # less the last character where a word follows, as the library would have it.
        import tiktoken

        spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text) and not text.startswith(MARKS, run.end()))
            found.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            found.append(np.array(spaces.encode_ordinary(text[run.start() : end]), np.uint32))
            at = end
        return np.concatenate([*found, self.encoding.encode_to_numpy(text[at:], allowed_special="all")])

    def format(self, turns: list[tuple[str, str]]) -> Formatted:
        """Format turns of role and text."""
        parts: list[str] = []
        at, spans = 0, []
        for role, text in turns:
            before, said = f"{START}{escaped(role)}{SEPARATOR}", escaped(text)
            begin = at + len(before.encode())
            at = begin + len(said.encode())
            if role == LEARNT and said:
                spans.append((begin, at))
            at += len(END)
            parts += before, said, END
        whole = "".join(parts)
        ids = self._encode(whole).astype("<u4")
        ends = np.cumsum(self.sizes[ids])
        begins, wanted = ends - self.sizes[ids], np.array(spans, np.int64).reshape(-1, 2)
        change = np.zeros(len(ids) + 1, np.int8)
        change[np.searchsorted(ends, wanted[:, 0], side="right")] += 1
        change[np.searchsorted(begins, wanted[:, 1], side="left")] -= 1
        return Formatted(ids, np.cumsum(change[:-1]).astype(np.uint8), len(whole))

    def read(self, ids: np.ndarray, learnt: np.ndarray) -> tuple[list[tuple[str, str]], list[str]]:
        """The turns that ids stand for, and the learnt texts among them."""
        turns = []
        for turn in self.encoding.decode(ids.tolist()).split(START)[1:]:
            role, _, text = turn.partition(SEPARATOR)
            turns.append((unescaped(role), unescaped(text.removesuffix(END))))
        edges = np.flatnonzero(np.diff(learnt, prepend=0, append=0).astype(np.int8)).reshape(-1, 2)
        return turns, [unescaped(self.encoding.decode(ids[a:b].tolist())) for a, b in edges]


@lru_cache(maxsize=1)
def chat_encoder_of(path: str) -> ChatEncoder:
    """The encoder of a vocabulary file, one for each Python worker."""
    return ChatEncoder(path)


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format all ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with a file of ranked byte sequences.

    Returns ``conv_id``, ``part`` and ``piece`` (both long, the order of its
    rows), ``ids`` (32-bit numbers, little-endian), ``learnt`` (a byte, 1 or 0,
    for each id), ``chars`` and ``whole``, which says that the row is its entire
    conversation. That holds unless a turn's number reaches ``TURNS`` or the
    text some 16 MB; longer conversations come in several rows, because no task
    should have to hold one. Their ids are the same as in one piece: a mark
    always begins a token.

    Turns follow their number (null first), then role and text, so repeated
    rows stay and their order is fixed. A null role or text is empty. Rows
    without ``conv_id`` are one conversation.
    """
    part = F.greatest(F.floor(F.coalesce("turn", F.lit(0)) / TURNS), F.lit(0)).cast("bigint")
    turns = conversations.select("conv_id", part.alias("part"), "turn", "role", "text")
    # Reads two number columns. Hardly any conversation is that long, so this mostly spares the texts a shuffle.
    long = stored(turns.filter("part > 0").select(F.col("conv_id").alias("_long")).distinct(), "long-conversations")
    long = F.broadcast(long) if long.count() <= FEW else long
    turns = turns.join(long, F.col("conv_id").eqNullSafe(F.col("_long")), "left").select(
        "conv_id", "part", F.when(F.col("part") > 0, False).otherwise(F.col("_long").isNull()).alias("whole"), "turn", "role", "text"
    )
    ordered = turns.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder_of(vocabulary)
        out: list[tuple] = []
        key, piece, size, held, said = None, 0, 0, 0, []

        def close(whole: bool) -> None:
            made = encoder.format(said)
            out.append((key[0], key[1], piece, made.ids.tobytes(), made.learnt.tobytes(), made.chars, whole))

        def rows() -> pa.RecordBatch:
            types = [pa.int64()] * 3 + [pa.binary()] * 2 + [pa.int64(), pa.bool_()]
            columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "piece", "ids", "learnt", "chars", "whole"])

        for batch in batches:
            for conv, number, whole, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (conv, number, whole) or size >= PART_BYTES:
                    same = key == (conv, number, whole)
                    if said:
                        close(key[2] and not piece and not same)
                        held += size
                    key, piece, size, said = (conv, number, whole), piece + 1 if same else 0, 0, []
                    if held >= HELD_BYTES:
                        yield rows()
                        held, out[:] = 0, []
                said.append((role or "", text or ""))
                size += len(text or "") + len(role or "")
        if said:
            close(key[2] and not piece)
            yield rows()

    schema = "conv_id bigint, part bigint, piece bigint, ids binary, learnt binary, chars bigint, whole boolean"
    return ordered.mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read ``formatted`` conversations back from their ids and masks, and sum each one up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role, a line
    break, its text and a line break), ``loss_chars`` and ``loss_sha256`` (of the
    learnt texts, end to end) and ``formatted_chars``. Of a conversation in
    several rows, one task reads the text piece by piece, for a checksum has to.
    """
    counts = ["n_turns", "loss_chars", "formatted_chars"]
    names = ["conv_id", "part", "piece", *counts, "turns", "loss", "whole"]
    types = [pa.int64()] * 6 + [pa.binary()] * 2 + [pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder_of(vocabulary)
        for batch in batches:
            out = []
            for conv, part, piece, ids, learnt, chars, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns, said = encoder.read(np.frombuffer(ids, "<u4"), np.frombuffer(learnt, np.uint8))
                texts = ["".join(f"{role}\n{text}\n" for role, text in turns).encode(), "".join(said).encode()]
                if whole:
                    texts = [sha256(x).digest() for x in texts]
                out.append((conv, part, piece, len(turns), sum(map(len, said)), chars, *texts, whole))
            if out:
                columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of rows with one ``conv_id``."""
        last, totals, hashes = None, None, None

        def row(conv, totals, digests) -> pa.RecordBatch:
            values = [conv, totals[0], digests[0], totals[1], digests[1], totals[2]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, kinds, strict=True)], names=result)

        for batch in batches:
            for conv, _, _, *figures, turns, loss, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if totals is not None and (whole or conv != last):
                    yield row(last, totals, [h.hexdigest() for h in hashes])
                    totals = None
                if whole:
                    yield row(conv, figures, [turns.hex(), loss.hex()])
                    continue
                if totals is None:
                    last, totals, hashes = conv, [0, 0, 0], [sha256(), sha256()]
                totals = [a + b for a, b in zip(totals, figures, strict=True)]
                hashes[0].update(turns)
                hashes[1].update(loss)
        if totals is not None:
            yield row(last, totals, [h.hexdigest() for h in hashes])

    result = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id bigint, part bigint, piece bigint, n_turns bigint, loss_chars bigint, formatted_chars bigint"
    parts = formatted.mapInArrow(read, f"{schema}, turns binary, loss binary, whole boolean")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return ordered.mapInArrow(
        sum_up, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
