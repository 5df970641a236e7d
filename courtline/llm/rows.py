"""Read the text tables, and run a per-document Python function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from courtline.sources.feeds import table_path

ROWS_PER_CALL = 256
RowFunction = Callable[..., Iterable[tuple]]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _value(scalar: pa.Scalar):
    """Python value of a cell; a list of numbers stays a NumPy array."""
    if isinstance(scalar, pa.ListScalar) and scalar.is_valid and pa.types.is_primitive(scalar.type.value_type):
        return scalar.values.to_numpy(zero_copy_only=False)
    return scalar.as_py()


def map_rows(df: DataFrame, make: Callable[[], RowFunction], schema: str) -> DataFrame:
    """One call of the made function per row; each call gives any number of output rows.

    ``make`` runs once per task, so that models load once there. Batches are
    bounded by Spark's Arrow settings, values are converted one row at a time
    and results leave after a few rows, so memory does not grow with a partition
    and a task never holds the results of a whole batch.
    """
    out_type = _parse_datatype_string(schema)
    assert isinstance(out_type, StructType)
    target = to_arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                block = batch.slice(start, ROWS_PER_CALL)
                rows = [out for row in zip(*block.columns) for out in call(*map(_value, row))]
                columns = zip(*rows) if rows else [[] for _ in target]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, out_type)


def keep_rows(df: DataFrame, column: str, make: Callable[[], Callable[[list], Iterable[bool]]]) -> DataFrame:
    """The rows for whose ``column`` values, passed as a list, the made function gives true; all columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                block = batch.slice(start, ROWS_PER_CALL)
                values = block.column(block.schema.get_field_index(column)).to_pylist()
                yield block.filter(pa.array([bool(k) for k in keep(values)], pa.bool_()))

    return df.mapInArrow(run, df.schema)
