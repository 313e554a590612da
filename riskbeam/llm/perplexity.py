"""Documents rejected by simple rules, or for the perplexity of an n-gram model of their language.

Spark counts the character 4-grams of all documents of each language and makes
a modified Kneser-Ney model from the counts. The model then scores every
document: one far above its language's usual perplexity is gibberish or another
language, one far below repeats itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, groups, texts_of, with_columns
from riskbeam.sources.storage import stored

# A symbol is a character, or half of one beyond U+FFFF, as in UTF-16. So a number of 64 bits holds any 4-gram exactly.
ORDER, BITS = 4, 16
SYMBOLS = 1 << BITS
# Quartile distances beyond the quartiles at which a language's two limits lie.
BAND = 3.0
# The least quartile distance, in logarithms. Texts of one language have 0.02 to 0.04; this is for a few that are much alike.
MIN_WIDTH = 0.01
# The part of a language's documents that copies of one text must make up for the model to know it too well.
COPIED = 0.005
# Languages with a model of their own, those with the most documents. All others share one.
LANGUAGES = 100
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words
# Different grams that a task counts before it passes them on, 16 bytes each.
HELD = 1 << 22
# The most frequent grams, which every task holds, 12 bytes each. The others are looked up by a join.
COMMON = 1 << 21
GROUP_CHARS = 1 << 21
# Whether a symbol is a letter or digit. The first halves of ideographs beyond U+20000 are.
LETTERS = np.array([chr(c).isalnum() or 0xD840 <= c < 0xD8C0 for c in range(SYMBOLS)])
SPACES, MARKS = b" \t\n\v\f\r", b"#*$%&|<>"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each symbol of the texts, and how many each text has.

    Before its first character a text counts as spaces.
    """
    padded = [(" " * (ORDER - 1) + t).encode("utf-16-le") for t in texts]
    lengths = np.array([len(x) // 2 - ORDER + 1 for x in padded], np.int64)
    symbols = np.frombuffer(b"".join(padded), np.uint16)
    keys = np.zeros(max(len(symbols) - ORDER + 1, 0), np.uint64)
    for i in range(ORDER):
        keys = keys << np.uint64(BITS) | symbols[i : len(symbols) - ORDER + 1 + i]
    wanted = np.ones(len(keys), bool)  # all but those across two texts
    wanted[np.cumsum(lengths + ORDER - 1)[:-1, None] - np.arange(1, ORDER)] = False
    return keys[wanted].view(np.int64), lengths


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def count_grams(docs: DataFrame) -> DataFrame:
    """``model``, ``gram`` and ``count`` over all whole texts of ``docs`` (``text``, ``model``).

    Tasks add up their own counts first, so the shuffle depends on how many
    different grams there are, not on the length of the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for model, (seen, counts) in held.items():
                arrays = [pa.array(np.full(len(seen), model, np.int32)), pa.array(seen), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, names=["model", "gram", "count"])
            held.clear()

        for batch in batches:
            for part in groups(batch, limit=GROUP_CHARS):
                models, texts = part.column("model").to_numpy(), texts_of(part)
                for model in np.unique(models).tolist():
                    new = np.unique(grams([texts[i] for i in np.flatnonzero(models == model)])[0], return_counts=True)
                    held[model] = _added(*map(np.concatenate, zip(held[model], new, strict=True))) if model in held else new
                if sum(len(seen) for seen, _ in held.values()) > HELD:
                    yield from emit()
        yield from emit()

    found = docs.select("text", "model").mapInArrow(count, "model int, gram bigint, count bigint")
    return found.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def _discounts(table: DataFrame) -> DataFrame:
    """What each ``model`` takes from counts of 1, 2 and more, from how many grams have counts of 1 to 4."""
    n = [F.col(f"n{k}") for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    found = [F.greatest(F.lit(0.05), F.least(F.lit(k - 0.05), k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]
    few = F.array(*[F.lit(0.5)] * 3)  # too few grams to tell, or none that rare
    sizes = table.groupBy("model").agg(*(F.count_if(F.col("count") == k).alias(f"n{k}") for k in range(1, 5)))
    return sizes.select("model", F.when(F.least(*n) > 0, F.array(*found)).otherwise(few).alias("discounts"))


def fit_models(counts: DataFrame) -> list[DataFrame]:
    """Modified Kneser-Ney models from ``model``, ``gram`` and ``count``: a table for each order, single symbols first.

    ``chance`` is the probability of a gram's last symbol after the others. A
    symbol not seen there has ``weight`` times its chance in the order below,
    which is ``below`` for those seen. Shorter grams are weighed by how many
    different symbols come before them. What follows the same symbols is at most
    65,536 rows, however many documents there are.
    """
    tables = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("gram")
        tables.insert(0, tables[0].groupBy("model", shorter).agg(F.count(F.lit(1)).alias("count")))
    fitted: list[DataFrame] = []
    for length, table in enumerate(tables):
        after = Window.partitionBy("model", F.shiftrightunsigned("gram", BITS))
        discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
        total = F.sum("count").over(after)
        table = table.join(F.broadcast(_discounts(table)), "model").select(
            "model", "gram", "count", ((F.col("count") - discount) / total).alias("own"),
            (F.sum(discount).over(after) / total).alias("weight"),
        )
        if fitted:
            below = fitted[-1].select("model", F.col("gram").alias("shorter"), F.col("chance").alias("below"))
            table = table.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1)))
            table = table.join(below, ["model", "shorter"]).drop("shorter")
        else:
            table = table.withColumn("below", F.lit(1 / SYMBOLS))
        chance = (F.col("own") + F.col("weight") * F.col("below")).alias("chance")
        fitted.append(stored(table.select("model", "gram", "count", chance, "below", "weight"), "ngram-model"))
    return fitted


def _common(model: DataFrame) -> Broadcast:
    """For each model, its grams among the ``COMMON`` most frequent of all, in order, and their logarithms."""
    size = F.floor(8 * F.log2("count"))
    held, least = 0, float("inf")
    for row in model.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred sizes at most
        held += row["count"]
        if held > COMMON:
            break
        least = row["size"]
    table = model.filter(size >= F.lit(least)).select("model", "gram", F.log("chance").cast("float").alias("log")).toArrow()
    models, keys, logs = (table.column(i).to_numpy() for i in range(3))
    order = np.argsort(keys)
    models, keys, logs = models[order], keys[order], logs[order]
    found = {number: (keys[models == number], logs[models == number]) for number in np.unique(models).tolist()}
    return model.sparkSession.sparkContext.broadcast(found)


def _logs(keys: np.ndarray, known: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The logarithm of each gram's chance; NaN for grams that are not among the ``known``, which are in order."""
    if not len(known):
        return np.full(len(keys), np.nan)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, logs[at], np.nan)


def _modelled(docs: DataFrame) -> Column:
    """The number of the model that a row of ``docs`` gets: its language's, 0 for all rare ones, -1 without a language."""
    often = docs.filter("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    number = F.lit(0)
    for i, row in enumerate(often.collect(), 1):
        number = F.when(F.col("lang") == row.lang, i).otherwise(number)
    return F.when(F.col("lang").isNull(), -1).otherwise(number)


def text_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, marks, repeated lines, and words in 3-word windows that occur again in the text."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    marks = len(data) - len(data.translate(None, MARKS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), len(text) - spaces, marks, len(lines) - len(set(lines)), repeated


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Figures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` says that a text has fewer than 50 words, or more than half
    of them in repeated passages. ``perplexity`` is that of the text under the
    model of its language, per letter or digit (null for an empty text). Marks
    and spaces have to be predicted too, but add nothing to the length: a row
    of equal marks, easy to predict, would otherwise make up for odd text.
    ``kept`` is false where ``base_failed`` holds, or where the perplexity's
    logarithm lies more than ``band`` quartile distances outside the quartiles
    of the language's texts that passed. Copies of a text count once there,
    and the distance as ``MIN_WIDTH`` at least. A text of which there are so many
    copies that the model learnt it is never too usual. Rows without a language are a
    language of their own, and so are those of all languages beyond the
    ``LANGUAGES`` most frequent ones together.
    """
    docs = docs.select("doc_id", "text", "lang", _modelled(docs).alias("model"))
    model = fit_models(stored(count_grams(docs), "gram-counts"))[-1]
    common = _common(model)

    def make():
        def figures(batch: pa.RecordBatch) -> list[list]:
            texts, models = texts_of(batch), batch.column("model").to_numpy()
            sums, letters, rare = ([None] * len(texts) for _ in range(3))
            for number in np.unique(models).tolist():
                mine = [i for i in np.flatnonzero(models == number).tolist() if texts[i]]
                for begin in range(0, len(mine), 256):
                    some = mine[begin : begin + 256]
                    keys, lengths = grams([texts[i] for i in some])
                    logs = _logs(keys, *common.value.get(number, (keys[:0], keys[:0])))
                    unknown, starts = np.isnan(logs), np.cumsum(lengths) - lengths
                    found = np.add.reduceat(np.where(unknown, 0, logs), starts, dtype=np.float64)
                    sizes = np.add.reduceat(LETTERS[keys & (SYMBOLS - 1)], starts, dtype=np.int64)
                    others = [None] * len(some)
                    if unknown.any():
                        others = [keys[x : x + n][unknown[x : x + n]] for x, n in zip(starts, lengths, strict=True)]
                    for i, total, n, other in zip(some, found.tolist(), sizes.tolist(), others, strict=True):
                        sums[i], letters[i], rare[i] = total, n, other
            return [*map(list, zip(*map(text_figures, texts), strict=True)), sums, letters, rare]

        return figures

    added = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    added += ", log_sum double, letters bigint, rare array<bigint>"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = docs.withColumns({"_text": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    found = stored(with_columns(rows, added, make).drop("text").withColumn("base_failed", failed), "document-figures")
    rare = found.select("row", "model", F.explode("rare").alias("gram")).join(model, ["model", "gram"])
    rare = stored(rare.groupBy("row").agg(F.sum(F.log("chance")).alias("rare_sum")), "rare-grams")
    total = F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0))
    found = found.drop("rare").join(rare, "row", "left")
    found = found.withColumn("log_ppl", F.when(F.col("letters").isNotNull(), -total / F.greatest("letters", F.lit(1))))
    quartiles = F.percentile_approx("log_ppl", [0.25, 0.75], 10_000)
    distinct = found.filter(~F.col("base_failed")).groupBy("model", "_text")
    distinct = distinct.agg(F.min("log_ppl").alias("log_ppl"), F.count(F.lit(1)).alias("copies"))
    usual = distinct.groupBy("model").agg(quartiles.alias("q"), F.sum("copies").alias("documents"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(MIN_WIDTH))
    low, high = F.col("q")[0] - band * width, F.col("q")[1] + band * width
    usual = stored(usual.select("model", low.alias("low"), high.alias("high"), "documents"), "perplexity-bands")
    copied = distinct.join(usual, "model").filter((F.col("copies") > 1) & (F.col("copies") > COPIED * F.col("documents")))
    # At most 1 / COPIED texts of each model.
    copied = F.broadcast(copied.select("model", "_text", F.lit(True).alias("learnt")))
    found = found.join(usual, "model", "left").join(copied, ["model", "_text"], "left")
    usually = (F.col("log_ppl") <= F.col("high")) & ((F.col("log_ppl") >= F.col("low")) | F.col("learnt").isNotNull())
    return found.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.exp("log_ppl").alias("perplexity"), (~F.col("base_failed") & usually).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of every document and whether it stays."""
    return judge_quality(documents(spark, tables_dir, "doc_id", "text", "lang"))
