"""Helpers shared by the text operators: reading tables, staging results, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from courierbook.session import scratch_path

#: Characters of text handed to a Python function at a time; one longer text still comes whole.
SLICE_CHARS = 4_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage with files that every executor sees, so a lost
    executor costs only its own unfinished tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, prepare: Callable[[], Callable[[dict], Iterable]], schema: str,
             keep: Iterable[str] = ()) -> DataFrame:
    """Apply a function to slices of rows; return the columns ``keep`` as they are and the new ones.

    ``prepare`` runs once in each task and returns that function, which gets a
    dict of column name to list of values and returns a list of equally long
    columns in the order of ``schema``. A kept column that has the name of a new
    one is replaced by it.
    """
    added: StructType = _parse_datatype_string(schema)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name in set(keep) and f.name.lower() not in taken]
    result = StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema, function = to_arrow_schema(result), prepare()
        for batch in batches:
            for part in slices(batch):
                new = function(part.to_pydict())
                columns = [part.column(f.name) for f in kept] + [
                    pa.array(c, type=f.type) for c, f in zip(new, list(arrow_schema)[len(kept):], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow_schema.names)

    return df.mapInArrow(run, result)


def slices(batch: pa.RecordBatch, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one slice's buffers stay near ``most`` bytes."""
    if batch.num_rows == 0:
        return
    rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def whole_text(column: str = "text"):
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
