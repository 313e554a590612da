"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads each window of a text forwards, another backwards. Together
they give every byte a probability for each language, and a document the mean
over its bytes. Training is plain numpy: backpropagation through time with
Adam on a bounded sample of labelled documents. Everything else covers whole
texts of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, texts_of, with_columns

HIDDEN = 8
# Bytes that the networks read before they start afresh.
WINDOW = 64
# Labelled documents of each language, and characters of each, that training may see.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 512
# Languages that can be learnt, those with the most labelled documents.
LANGUAGES = 1000
STEPS, BATCH, RATE = 400, 192, 0.02
UNKNOWN = "und"
# Below this mean probability a document's language counts as not recognised.
MIN_SCORE = 0.4
LETTER = regex.compile(r"\p{L}")
# Windows scored together.
LANES = 2048


@dataclass
class Direction:
    """One direction's weights, feature by feature: input (3H, 256), recurrent (3H, H) and bias (3H, 1).

    The three blocks of H rows are the update gate, the reset gate and the candidate.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(net: Direction, data: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (T, H, lanes) after each byte of ``data`` (T, lanes); where nothing is ``there`` the state is 0.

    ``keep`` gets what the backward pass needs of each step.
    """
    size = net.recurrent.shape[1]
    states = np.empty((len(data), size, data.shape[1]), np.float32)
    state = np.zeros(states.shape[1:], np.float32)
    inputs = net.inputs + net.bias
    for t, codes in enumerate(data):
        seen, carried = inputs.take(codes, axis=1), net.recurrent @ state
        gates = _sigmoid(seen[: 2 * size] + carried[: 2 * size])
        update, reset = gates[:size], gates[size:]
        candidate = np.tanh(seen[2 * size :] + reset * carried[2 * size :])
        if keep is not None:
            keep.append((codes, state, update, reset, candidate, carried[2 * size :]))
        state = (candidate + update * (state - candidate)) * there[t]
        states[t] = state
    return states


def _unread(net: Direction, kept: list, there: np.ndarray, given: np.ndarray) -> Direction:
    """Gradients of one direction from ``given``, those of its states: backpropagation through time."""
    size = net.recurrent.shape[1]
    grads = Direction(*(np.zeros_like(x) for x in (net.inputs, net.recurrent, net.bias)))
    ahead = np.zeros(given.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        codes, before, update, reset, candidate, carried = kept[t]
        d = (given[t] + ahead) * there[t]
        d_candidate = d * (1 - update) * (1 - candidate**2)
        d_update = d * (before - candidate) * update * (1 - update)
        d_reset = d_candidate * carried * reset * (1 - reset)
        d_seen = np.concatenate([d_update, d_reset, d_candidate])
        d_carried = np.concatenate([d_update, d_reset, d_candidate * reset])
        ahead = d * update + net.recurrent.T @ d_carried
        grads.recurrent += d_carried @ before.T
        grads.bias += d_seen.sum(1, keepdims=True)
        by_code = np.zeros((256, codes.size), np.float32)
        by_code[codes, np.arange(codes.size)] = 1
        grads.inputs += d_seen @ by_code.T
    return grads


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-2, keepdims=True))
    return x / x.sum(-2, keepdims=True)


class LanguageNetwork:
    """The two directions, and the layer that turns their states into probabilities of ``languages``."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 3):
        random = np.random.default_rng(seed)

        def drawn(rows: int, columns: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, (rows, columns)).astype(np.float32)

        self.languages = languages
        self.forward, self.backward = (
            Direction(drawn(3 * hidden, 256, 0.3), drawn(3 * hidden, hidden, hidden**-0.5), drawn(3 * hidden, 1, 0.01))
            for _ in range(2)
        )
        self.out = drawn(len(languages), 2 * hidden, 0.3)
        self.out_bias = np.zeros((len(languages), 1), np.float32)

    def _weights(self) -> list[np.ndarray]:
        return [*vars(self.forward).values(), *vars(self.backward).values(), self.out, self.out_bias]

    def positions(self, data: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Probabilities (T, languages, lanes) for every byte of ``data`` (T, lanes)."""
        ahead = _read(self.forward, data, there)
        back = _read(self.backward, data[::-1], there[::-1])[::-1]
        size = ahead.shape[1]
        return _softmax(self.out[:, :size] @ ahead + self.out[:, size:] @ back + self.out_bias)

    def gradients(self, data: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the bytes of labelled windows, and its gradients in the order of the weights."""
        kept: tuple[list, list] = ([], [])
        ahead = _read(self.forward, data, there, kept[0])
        back = _read(self.backward, data[::-1], there[::-1], kept[1])[::-1]
        both = np.concatenate([ahead, back], axis=1)
        found = _softmax(self.out @ both + self.out_bias)
        lanes, total = np.arange(len(labels)), there.sum()
        loss = float(-(np.log(found[:, labels, lanes] + 1e-9) * there).sum() / total)
        found[:, labels, lanes] -= 1
        found *= there[:, None] / total
        given = self.out.T @ found
        size = ahead.shape[1]
        forward = _unread(self.forward, kept[0], there, given[:, :size])
        backward = _unread(self.backward, kept[1], there[::-1], given[::-1, size:])
        out = np.einsum("tlk,thk->lh", found, both, optimize=True)
        return loss, [*vars(forward).values(), *vars(backward).values(), out, found.sum((0, 2))[:, None]]

    def fit(self, texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 5) -> float:
        """Train on random windows, all languages equally often; returns the last loss."""
        random, loss = np.random.default_rng(seed), 0.0
        of = [[t for t, x in zip(texts, labels, strict=True) if x == language and t] for language in self.languages]
        means, squares = ([np.zeros_like(w) for w in self._weights()] for _ in range(2))
        for step in range(1, steps + 1):
            drawn = random.integers(len(of), size=BATCH)
            picked = [of[i][random.integers(len(of[i]))] for i in drawn]
            begins = [random.integers(max(1, len(t) - WINDOW + 1)) for t in picked]
            data, there = _windows([t[b : b + WINDOW] for t, b in zip(picked, begins, strict=True)])
            loss, grads = self.gradients(data, there, drawn)
            rate = RATE * (1 - (step - 1) / steps)
            for w, g, m, s in zip(self._weights(), grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return loss

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each text; 0 for an empty one."""
        sums = np.zeros((len(texts), len(self.languages)))
        for owners, windows in _batches(texts):
            data, there = _windows(windows)
            found = np.einsum("tlk,tk->kl", self.positions(data, there), there)
            np.add.at(sums, owners, found)
        return sums / np.maximum([[len(t)] for t in texts], 1)


def _windows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (T, parts) padded with 0, and 1.0 where there is a byte."""
    width = max(map(len, parts))
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(-1, width).T
    there = np.arange(width)[:, None] < np.array([len(p) for p in parts])
    return np.ascontiguousarray(data), there.astype(np.float32)


def _batches(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    owners: list[int] = []
    parts: list[bytes] = []
    for i, text in enumerate(texts):
        for begin in range(0, len(text), WINDOW):
            owners.append(i)
            parts.append(text[begin : begin + WINDOW])
            if len(parts) == LANES:
                yield owners, parts
                owners, parts = [], []
    if parts:
        yield owners, parts


def train_language_network(
    docs: DataFrame, usable: Column | None = None, per_language: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS
) -> LanguageNetwork | None:
    """A network for the languages of ``docs`` (``doc_id``, ``text``, ``lang``); None if no row is labelled.

    It learns from at most ``per_language`` documents of each language, those
    with the smallest hash of ``doc_id``, and ``chars`` characters of each,
    from a place that the hash picks as well. Only these rows reach the driver,
    and only those of the ``LANGUAGES`` most frequent languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    if usable is not None:
        labelled = labelled.filter(usable)
    drawn = F.xxhash64("doc_id", F.lit(7))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id"))
    # About twice the wanted number of each language have a hash this small; only these are ranked.
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    counts = F.broadcast(counts.select("lang", (F.lit(2.0 * per_language + 50) / F.col("count")).alias("part")))
    small = F.shiftrightunsigned("drawn", 11) / F.lit(float(1 << 53)) < F.col("part")
    ranked = labelled.select("doc_id", "lang", drawn.alias("drawn")).join(counts, "lang").filter(small)
    chosen = ranked.withColumn("place", place).filter(F.col("place") <= per_language).select("doc_id", "lang")
    begin = F.pmod(drawn, F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    # The chosen ids are few however large the table is, so they may go to every task.
    rows = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select(
        "lang", F.substring(F.col("text"), begin, F.lit(chars)).alias("text")
    )
    sample = sorted((r.lang, r.text) for r in rows.collect() if r.text)
    if not sample:
        return None
    network = LanguageNetwork(sorted({lang for lang, _ in sample}))
    network.fit([text.encode() for _, text in sample], [lang for lang, _ in sample])
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's mean probability over all bytes of the text.

    A text that is null, or has no letter, is ``und`` with score 0, and so is
    every text if there is no network. Columns of these names are replaced.
    """

    return with_columns(docs, "lang_pred string, score double", lambda: _predictor(network, text), text)


def drop_unrecognised(docs: DataFrame, network: LanguageNetwork | None, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` whose ``text`` is recognisably in one of the network's languages, columns unchanged."""

    def make():
        predict = _predictor(network, "text")
        return lambda batch: [[score >= min_score for score in predict(batch)[1]]]

    return with_columns(docs, "_recognised boolean", make).filter("_recognised").drop("_recognised")


def _predictor(network: LanguageNetwork | None, text: str) -> Callable[[pa.RecordBatch], list[list]]:
    """The function that gives a batch's languages and scores."""

    def predict(batch: pa.RecordBatch) -> list[list]:
        texts = texts_of(batch, text)
        if network is None:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        found = network.predict([t.encode() for t in texts])
        lettered = [LETTER.search(t) is not None for t in texts]
        best = found.argmax(1)
        return [
            [network.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)],
            [min(float(f[b]), 1.0) if ok else 0.0 for f, b, ok in zip(found, best, lettered, strict=True)],
        ]

    return predict


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that one fifth of the documents is kept from."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    network = train_language_network(docs, ~held_out)
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
