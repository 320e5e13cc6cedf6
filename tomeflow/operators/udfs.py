"""Python functions applied to columns: the slow path, kept Arrow-batched.

Built-in expressions stay on the JVM inside generated code; these helpers
exist for logic that has no built-in form. ``apply_values`` runs a scalar
Python function over one column with a pandas UDF (whole Arrow batches per
call); ``apply_rows`` runs a function of several columns per row through
``mapInPandas``, one pandas frame per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_values(col: str | Column, fn: Callable, return_type: str) -> Column:
    """A Python function of one value applied to a column via a pandas UDF."""

    @F.pandas_udf(return_type)
    def run(series: pd.Series) -> pd.Series:
        return series.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return run(F.col(col) if isinstance(col, str) else col)


def apply_rows(df: DataFrame, fn: Callable[..., object], inputs: Sequence[str], name: str,
               return_type: str) -> DataFrame:
    """Add ``name`` = ``fn(*row[inputs])`` for every row, batch by batch."""
    inputs = list(inputs)
    schema = ", ".join([f"`{n}` {t}" for n, t in df.dtypes] + [f"`{name}` {return_type}"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = [fn(*vals) for vals in zip(*[pdf[c].tolist() for c in inputs])]
            yield pdf.assign(**{name: values})

    return df.mapInPandas(run, schema)
