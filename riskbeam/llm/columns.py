"""Adding columns to a table with an Arrow function, and reading text columns.

``with_columns`` is how the operators of this package run numpy code: one pass
over the rows, no shuffle, every other column kept as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters of text that one call of an operator's function gets, so that
# memory depends on neither the number nor the length of a batch's texts.
GROUP_CHARS = 1 << 20

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Column: the number of words of a text column (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A batch's texts, null as empty."""
    return [x or "" for x in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def groups(batch: pa.RecordBatch, name: str = "text", limit: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(name))), 0)
    begin = held = 0
    for i, size in enumerate(sizes.to_pylist()):
        if held and held + size > limit:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def with_columns(
    df: DataFrame,
    added: str,
    make: Callable[[], Callable[[pa.RecordBatch], list]],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with the columns that ``added`` declares (a DDL string).

    ``make`` is called once in each task and returns the function that gives a
    batch's new columns, in order. Columns of ``df`` that have one of the new
    names, in any case, are replaced. Without ``keep_text`` the column ``text`` is
    read but not returned, which spares the memory and time of handing it back.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    df = df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in names))
    kept = [i for i, f in enumerate(df.schema.fields) if keep_text or f.name != text]
    schema = StructType([*(df.schema.fields[i] for i in kept), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = list(to_arrow_schema(new))
        function = make()
        for batch in batches:
            for part in groups(batch, text):
                arrays = [pa.array(x, f.type) for x, f in zip(function(part), fields, strict=True)]
                old = part.select(kept)
                yield pa.RecordBatch.from_arrays([*old.columns, *arrays], schema=pa.schema([*old.schema, *fields]))

    return df.mapInArrow(run, schema)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, with just these columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)
