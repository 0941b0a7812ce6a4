"""Column functions that run Python over Arrow batches of texts.

Spark bounds a batch by rows and by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``), so long texts do not pile up
in a worker. Only the argument columns travel to Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.runtime import ship_package

#: Rows of a batch that are Python objects at the same time.
ROWS = 256


def text_function(convert: Callable[..., pa.Array], returns: str, rows: int = ROWS) -> Callable[..., Column]:
    """A column function that applies ``convert`` to lists of up to ``rows`` values.

    ``convert`` gets one Python list per argument column and returns an Arrow
    array of the same length.
    """

    def single(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for at in range(0, len(values), rows):
                yield convert(values.slice(at, rows).to_pylist())

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for at in range(0, len(columns[0]), rows):
                yield convert(*(values.slice(at, rows).to_pylist() for values in columns))

    def apply(*columns: Column | str) -> Column:
        ship_package(SparkSession.active())
        chosen = single if len(columns) == 1 else several
        chosen.__annotations__ = {
            "batches": Iterator[pa.Array] if chosen is single else Iterator[tuple[pa.Array, ...]],
            "return": Iterator[pa.Array],
        }
        return F.arrow_udf(chosen, returns)(*columns)

    return apply


def struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, whatever the letter case."""
    taken = {name.lower() for name in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """A column name as it must be written where dots would mean fields."""
    return "`" + re.sub("`", "``", name) + "`"
