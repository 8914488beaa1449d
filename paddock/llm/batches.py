"""Whole texts through Arrow batches: one output row per input row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_texts(
    docs: DataFrame,
    columns: str,
    make: Callable[[], Callable],
    by_batch: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key`` followed by ``columns`` (a DDL list) computed from each row's text.

    ``make`` runs once per task and returns the function that turns a text into
    its row of values, or, ``by_batch``, a list of texts into their rows. Tables
    that it builds are shared by the rows of the task. A null text is handled as
    an empty one. Other columns of ``docs`` are not read.
    """
    kind = docs.schema[key].dataType
    schema = StructType().add(key, kind)
    for field in _parse_datatype_string(columns):
        schema.add(field)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = apply(texts) if by_batch and texts else [apply(t) for t in texts]
            made = list(zip(*rows)) if rows else [()] * (len(arrow) - 1)
            arrays = [batch.column(0).cast(arrow.field(0).type)]
            arrays += [pa.array(v, f.type) for v, f in zip(made, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
