"""Column expressions. Each takes columns or column names and returns a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """True where none of the named columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))
