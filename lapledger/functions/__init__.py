"""Column expressions that use only Spark built-in functions, so they run in the JVM."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (as_column(col).isNotNull() for col in cols))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for numbers that are neither infinite nor NaN (ordered above infinity in Spark)."""
    return F.abs(value) < float("inf")
