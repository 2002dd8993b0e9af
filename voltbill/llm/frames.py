"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """A column name based on ``base`` that ``df`` doesn't use, in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def map_texts(
    df: DataFrame,
    row_fn: Callable[[Iterable[bytes]], Iterable[tuple]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One output row for each input row: its id, then what ``row_fn`` yields.

    ``row_fn`` gets all UTF-8 texts of a task, one at a time (empty for null),
    and yields one tuple for each, in order, for the columns in ``schema``.
    """
    out = df.select(F.col(id_col).alias("id_"), F.col(text_col).alias("text_"))
    kind = out.schema["id_"].dataType.simpleString()
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    names = [id_col, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [_arrow_type(part) for part in schema.split(",")]
        ids: list[pa.Array] = []

        def texts() -> Iterator[bytes]:
            for batch in filter(len, batches):
                ids.append(batch.column(0))
                yield from utf8(batch.column(1))

        rows: list[tuple] = []
        for row in row_fn(texts()):
            rows.append(row)
            while ids and len(rows) == len(ids[0]):
                cells = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays([ids.pop(0), *cells], names=names)
                rows.clear()

    return out.mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def filter_texts(
    df: DataFrame, keep: Callable[[Iterable[bytes]], Iterable[bool]], text_col: str = "text"
) -> DataFrame:
    """The rows of ``df``, all columns unchanged, whose text ``keep`` accepts.

    ``keep`` gets all texts of a task, one at a time, and answers in order.
    """
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing: list[pa.RecordBatch] = []

        def texts() -> Iterator[bytes]:
            for batch in filter(len, batches):
                passing.append(batch)
                yield from utf8(batch.column(at))

        kept: list[bool] = []
        for accepted in keep(texts()):
            kept.append(accepted)
            while passing and len(kept) == passing[0].num_rows:
                yield passing.pop(0).filter(pa.array(kept, pa.bool_()))
                kept.clear()

    return df.mapInArrow(run, df.schema)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as bytes, one at a time; null is empty."""
    binary = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    return (cell.as_py() or b"" for cell in binary)


def _arrow_type(declared: str) -> pa.DataType:
    kind = declared.strip().split(" ")[1]
    return {
        "long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
    }[kind]
