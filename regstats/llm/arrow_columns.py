"""Adding a column that Python computes in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows converted at once; bounds a task's memory when texts are long.
BATCH_ROWS = 512


def with_arrow_column(
    rows: DataFrame, name: str, kind: T.DataType, source: Column, converter: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """``rows`` with the column ``name``, made of the values of ``source``.

    ``converter`` runs once in each task and returns what turns a batch of values into
    results. An existing column of the name keeps its place.
    """
    names = [f.name for f in rows.schema.fields]
    new = T.StructField(name, kind)
    schema = T.StructType([new if f.name == name else f for f in rows.schema.fields] + [new] * (name not in names))
    at = schema.names.index(name)
    kept = [F.col(f"`{n}`") for n in names if n != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = converter()
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(begin, BATCH_ROWS)
                columns = part.columns[:-1]
                columns.insert(at, convert(part.column(part.num_columns - 1)))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.select(*kept, source.alias("_source")).mapInArrow(run, schema)
