"""Add columns to a DataFrame from vectorised functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plantwatch.llm.textvec import chunks


def append_columns(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
                   text: str = "text", drop: Iterable[str] = ()) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each run of rows.

    ``fields`` names and types the new columns (DDL). A column of ``df`` with
    such a name, in any case, is replaced; those in ``drop`` are read by
    ``compute`` but not returned. Rows come in runs of a few MB of ``text``.
    """
    new = StructType.fromDDL(fields)
    gone = {name.lower() for name in [*new.names, *drop]}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                made = list(compute(part))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + made, names=names)

    return df.mapInArrow(run, StructType(kept + new.fields))
