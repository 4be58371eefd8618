"""Column expressions that use only built-in Spark functions.

Each function accepts a Column or a column name. Unparseable strings return null instead of
failing the job, and results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col
