"""Tables as CSV files, without loss.

Every cell is quoted text. NULL is written as ``\\N``, so it differs from an empty text; a text that reads like that, or like it with more
backslashes in front, gets one more. A file that lacks a column, a row with too few or too many cells, and a cell that its column can't
hold stop the job that reads them, with the row in the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder import schemas
from larder.sources.tables import conform

_NULL = r"\N"
_LIKE_NULL = r"^\\+N$"
_FORMAT = {"header": True, "nullValue": _NULL, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False}
_UNREADABLE = "_unreadable_row"


def write_csv_table(table: DataFrame, path: str) -> None:
    """Write ``table`` as CSV files with header names under ``path``."""
    cells = []
    for column in table.schema:
        text = F.col(column.name).cast("string")
        cells.append(F.when(text.rlike(_LIKE_NULL), F.concat(F.lit("\\"), text)).otherwise(text).alias(column.name))
    table.select(*cells).write.options(quoteAll=True, emptyValue="", **_FORMAT).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` from CSV files with header names, with its declared types. Cells without quotes are read, too; empty ones are NULL."""
    names = schemas.TABLES[name].names
    cells = StructType([StructField(column, StringType()) for column in [*names, _UNREADABLE]])
    rows = spark.read.schema(cells).options(multiLine=True, enforceSchema=False, emptyValue="", columnNameOfCorruptRecord=_UNREADABLE, **_FORMAT).csv(path)
    bad = F.raise_error(F.concat(F.lit(f"unreadable row in a file of {name}: "), F.col(_UNREADABLE)))
    texts = [F.when(F.col(_UNREADABLE).isNotNull(), bad).when(F.col(c).rlike(_LIKE_NULL), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c)
             for c in names]
    return conform(rows.select(*texts), schemas.TABLES[name], name)
