"""Shared steps of the text jobs: written intermediate tables, row identity and per-batch columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.store import run_folder

#: Bytes of an Arrow batch that are computed at a time, about; a task holds the Python values of one such part.
PART_BYTES = 2**22


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint directory and read it back.

    This cuts lineage in a place that outlives any executor, and gives the
    planner the table's true size, so it broadcasts only what is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str = "__row_key__") -> DataFrame:
    """Add a key that tells rows apart even when they are equal, the same on every read.

    Rows of a parquet table are named by file and position. Any other frame
    is first written, because its rows have no lasting position.
    """
    try:
        df.select("_metadata.row_index")
    except Exception as e:
        if "UNRESOLVED" not in str(e) and "FIELD_NOT_FOUND" not in str(e):
            raise
        df = stored(df, "rows")
    return df.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in parts of about ``PART_BYTES`` or less, if no single row is larger."""
    for batch in batches:
        rows = max(1, len(batch) * PART_BYTES // max(batch.nbytes, 1))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, schema: str | StructType,
                compute: Callable[[pa.RecordBatch], list[pa.Array | list]]) -> DataFrame:
    """Turn each Arrow batch of ``df``, in parts if it is large, into columns of ``schema``, given in order."""
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(target)

        def computed(part: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                 for c, f in zip(compute(part), arrow)], schema=arrow)

        # Only this pool gives all freed memory back; a Python worker waits for its next task beside those that run.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from map(computed, parts(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, target)
