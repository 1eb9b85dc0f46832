"""Column functions that run Python over Arrow batches of one column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def per_value(function: Callable, result: str) -> Callable:
    """A column function that applies ``function`` to each value of a column.

    ``result`` is the Spark type of the outcome in DDL form.  For a struct,
    ``function`` returns a tuple in the order of the fields.  Nulls are passed
    as None.
    """
    kind = T._parse_datatype_string(result)
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in kind] if isinstance(kind, T.StructType) else None

    def batch(values: pa.Array) -> pa.Array:
        rows = [function(v.as_py()) for v in values]
        if fields is None:
            return pa.array(rows, to_arrow_type(kind))
        columns = zip(*rows) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    return F.arrow_udf(batch, kind)
