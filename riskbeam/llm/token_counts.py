"""Token counts of whole texts, without encoding them."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.columns import documents, texts_of, with_columns
from riskbeam.llm.transducer import PieceTokenCounter

DEFAULT_LIMIT = 4096


@lru_cache(maxsize=2)
def counter_of(path: str) -> PieceTokenCounter:
    """The compiled counter of a model file; one for each Python worker, so it stays warm between tasks."""
    return PieceTokenCounter(path)


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the model gives the whole text.

    ``model`` is the path of a SentencePiece byte-pair model on every machine.
    Begin and end tokens are not counted, and the names of special tokens
    inside a text are ordinary text. A null or empty text has no tokens. An
    ``n_tokens`` column that is there already is replaced; rows and all other
    columns stay as they are.
    """

    def make():
        counter = counter_of(model)
        return lambda batch: [counter.count(texts_of(batch, text))]

    return with_columns(docs, "n_tokens bigint", make, text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens.

    ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``).
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, tables_dir, "doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > DEFAULT_LIMIT).alias("over_limit"),
    )
