"""Text forms of numbers that must match Python's output exactly.

Java formats doubles differently from Python (``1.0E-5`` against ``1e-05``;
``%e`` rounds the shortest decimal form half-up, Python rounds the exact
binary value half-even).  These few display and audit columns are produced
by Arrow-batched pandas UDFs, applied after filters and limits so that
they only ever see the rows that are shown or stored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matcat.session import ship_with_tasks


@F.pandas_udf(StringType())
def _repr_double(values: pd.Series) -> pd.Series:
    # nulls are masked by the caller, so every value here is a real double
    return values.map(lambda v: repr(float(v)))


def py_repr_double(c: Column) -> Column:
    """``repr(float)`` of a double column (``1e-05``, ``100.0``, ``nan``)."""
    return F.when(c.isNotNull(), _repr_double(c))


def _e_format(precision: int):
    @F.pandas_udf(StringType())
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else f"{float(v):.{precision}e}")

    return fmt


_E2 = _e_format(2)
_E6 = _e_format(6)


def c_e_format(c: Column, precision: int) -> Column:
    """C ``%.<precision>e`` of a double (``1.10e+04``); null stays null."""
    udf = {2: _E2, 6: _E6}.get(precision) or _e_format(precision)
    return F.when(c.isNotNull(), udf(c))


ship_with_tasks(__name__)
