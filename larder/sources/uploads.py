"""Catalog upload files.

Shop staff upload CSV files whose header names the fields SKU, Name, Category, Unit, Price and Reorder_Pt, in any
order. Fields are bound by header name and kept as text exactly as typed; conversion and validation belong to the
import job, which must see the raw cells to report why a row was skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ids import allocate_ids
from larder.operators.joins import join_small

# Header fields of an upload file and the column each one fills.
UPLOAD_FIELDS = (
    ("SKU", "sku"),
    ("Name", "name"),
    ("Category", "category"),
    ("Unit", "unit"),
    ("Price", "price"),
    ("Reorder_Pt", "reorder_pt"),
)


def read_product_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read upload CSV files as text rows, each file's fields bound by the names in its own header.

    Files may list the fields in any order and carry extra columns. Every row is read positionally as text
    (``multiLine``, so a file is read whole by one task and quoted cells may hold commas, quotes and line breaks);
    each file's first row is its header, and a field's cell is looked up at the position of its name in that
    header. Cells keep their spaces and a blank cell is an empty string. ``upload_file`` is the file's name, or that
    of its folder where that is called ``upload_file=<name>``. ``row_id`` numbers data rows in file order (files by name). A
    file lacking a field fails the job.
    """
    # A row has at most one cell more than its line has commas; cells beyond the widest line's have no header.
    commas = spark.read.option("recursiveFileLookup", True).text(paths).agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0]
    width = 1 + (commas or 0)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    raw = (spark.read.schema(schema).option("header", False).option("multiLine", True).option("escape", '"').option("maxColumns", width + 1)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("recursiveFileLookup", True).csv(paths))
    cells = F.array(*[F.col(f"_c{i}") for i in range(width)])
    rows = raw.select(F.input_file_name().alias("_path"), F.monotonically_increasing_id().alias("_pos"),
                      cells.alias("_cells"))
    # One row per file: joined to the data rows through a size-checked broadcast, so a file holding most rows is
    # never shuffled to one task by its name.
    firsts = rows.groupBy("_path").agg(F.min("_pos").alias("_pos"))
    # A byte-order mark saved before the first header name is not part of it.
    headers = join_small(rows, firsts, ["_path", "_pos"], "left_semi").select(
        "_path", F.transform("_cells", lambda h: F.regexp_replace(h, "^\ufeff", "")).alias("_header"))
    data = join_small(join_small(rows, firsts, ["_path", "_pos"], "left_anti"), headers, "_path")

    def field(header_name: str) -> Column:
        at = F.array_position("_header", header_name)
        missing = F.raise_error(F.concat(F.lit(f"upload lacks header field {header_name}: "), F.col("_path")))
        return F.when(at == 0, missing).otherwise(F.coalesce(F.element_at("_cells", at.cast("int")), F.lit("")))

    named = F.regexp_extract("_path", r"/(?:upload_file=([^/]+)/)?([^/]+)$", 1), F.regexp_extract("_path", r"([^/]+)$", 1)
    name = F.url_decode(F.replace(F.when(named[0] != "", named[0]).otherwise(named[1]), F.lit("+"), F.lit("%2B")))
    bound = data.select(name.alias("upload_file"), "_path", "_pos", *[field(h).alias(c) for h, c in UPLOAD_FIELDS])
    return allocate_ids(bound, ["upload_file", "_path", "_pos"], "row_id", ordered=True).select(
        "row_id", "upload_file", *[c for _, c in UPLOAD_FIELDS])


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Conform stored upload rows: the six text fields kept exactly as stored, nothing converted or dropped."""
    return uploads.select("row_id", "upload_file", *[c for _, c in UPLOAD_FIELDS])


def upload_previews(uploads: DataFrame, rows: int = 3) -> DataFrame:
    """The first ``rows`` rows (smallest row_id) of every upload file, for a preview before importing.

    ``row_number() <= rows`` lets Spark keep only the first rows of each file inside every task before the shuffle
    (a partial window group limit), so a very large file never travels whole to one task.
    """
    w = Window.partitionBy("upload_file").orderBy("row_id")
    return (uploads.withColumn("preview_row", F.row_number().over(w))
            .filter(F.col("preview_row") <= rows))


def numbered_rows(uploads: DataFrame) -> DataFrame:
    """``uploads`` with ``row_number``, the position of each row in its file from 1. Row ids must be dense, as :func:`read_product_csv` makes them."""
    first = uploads.groupBy("upload_file").agg(F.min("row_id").alias("_first"))
    return join_small(uploads, first, "upload_file").withColumn("row_number", F.col("row_id") - F.col("_first") + 1).drop("_first")
