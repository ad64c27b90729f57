"""Wrappers for Python user-defined functions (UDFs). Rows are sent to Python in Arrow batches.

Integer and boolean columns use pandas nullable dtypes, so a 64-bit ID is not rounded to a float
when its batch contains a null. NaN results are treated as null, following pandas semantics.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from millrace.functions.names import ColumnOrName, column, quoted
from millrace.operators.cleaning import require_columns
from millrace.schemas import Schema

_NULLABLE_DTYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def apply_elementwise(
    col: ColumnOrName, func: Callable, return_type: str, vectorized: bool = False
) -> Column:
    """Apply ``func`` to each value of ``col`` and return a column of ``return_type``.

    By default, ``func`` takes a scalar and is not called for nulls. With ``vectorized``, it takes a
    pandas Series, including nulls, and returns a result of the same length, which is much faster.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        if vectorized:
            return _to_arrow(func(_to_pandas(batch)), arrow_type)
        results = [
            None if value is None else func(value) for value in batch.to_pylist()
        ]
        return _to_arrow(results, arrow_type)

    return F.arrow_udf(process_batch, spark_type)(column(col))


def apply_rows(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    inputs: Sequence[str] | Mapping[str, str],
    outputs: Schema,
    constants: Mapping[str, Any] | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Apply ``func`` to each row and append the columns declared in ``outputs``.

    ``func`` receives ``inputs`` and ``constants`` as keyword arguments and returns a mapping of
    output names to values. ``inputs`` lists columns, or maps argument names to columns. With
    ``vectorized``, ``func`` is called once per batch with pandas Series and returns one array per
    output.
    """
    arg_cols = (
        dict(inputs) if isinstance(inputs, Mapping) else {name: name for name in inputs}
    )
    require_columns(df, arg_cols.values())
    constants = dict(constants or {})
    return_type = _struct_type(outputs)
    fields = list(to_arrow_schema(return_type))

    def process_batch(*input_arrays: pa.Array) -> pa.Array:
        if vectorized:
            results = func(
                **dict(zip(arg_cols, map(_to_pandas, input_arrays))), **constants
            )
        else:
            records = zip(*(array.to_pylist() for array in input_arrays))
            row_results = [
                func(**dict(zip(arg_cols, record)), **constants) for record in records
            ]
            results = {
                name: [row_result[name] for row_result in row_results]
                for name in outputs
            }
        output_arrays = [_to_arrow(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(output_arrays, fields=fields)

    result = F.arrow_udf(process_batch, return_type)(*map(column, arg_cols.values()))
    output_exprs = {name: F.col("_result")[name] for name in outputs}
    return df.withColumn("_result", result).withColumns(output_exprs).drop("_result")


def map_batches(
    df: DataFrame, func: Callable[..., pd.DataFrame], schema: Schema, /, *args, **kwargs
) -> DataFrame:
    """Apply ``func(batch, *args, **kwargs)`` to ``df`` in batches of bounded size.

    Each batch is a non-empty pandas DataFrame. ``func`` may return any number of rows; its output
    columns are selected by name and converted to ``schema``.
    """
    return_type = _struct_type(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(
                result_pdf := func(_to_pandas(batch), *args, **kwargs)
            ):
                arrays = [
                    _to_arrow(result_pdf[field.name], field.type)
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, return_type)


def _struct_type(schema: Schema) -> StructType:
    return DataType.fromDDL(
        ", ".join(f"{quoted(name)} {data_type}" for name, data_type in schema.items())
    )


def _to_pandas(batch: pa.Array | pa.RecordBatch) -> pd.Series | pd.DataFrame:
    # Arrow buffers are read-only; copy so that UDFs can modify the data in place.
    return batch.to_pandas(types_mapper=_NULLABLE_DTYPES.get).copy()


def _to_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return pa.array(values, type=arrow_type, from_pandas=True)
