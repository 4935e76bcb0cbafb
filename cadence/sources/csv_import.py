"""Import of CSV extracts into a typed table, with unreadable lines set aside.

Every field is read as text and then has to fit its column's type as it stands:
an amount with a decimal comma, too many decimals or a digit too many is no number
here, although a lenient reader would load it as another one. A line with any such
field, or with a field too few or too many, keeps its original text and file name
and is never loaded.

Text fields may hold line breaks, so a file is read by one task; an extract that
comes in several files is read in parallel. A quotation mark that is never closed
takes the lines up to the next one with it: all of them are set aside as one.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADED, REJECTED, TEXTLESS = "loaded", "rejected", "textless"

#: How a value of each type is written; everything else is unreadable.
PATTERNS = {
    "tinyint": r"^[+-]?\d+$", "smallint": r"^[+-]?\d+$", "int": r"^[+-]?\d+$", "bigint": r"^[+-]?\d+$",
    "float": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
    "boolean": r"^(true|false)$",
    "date": r"^[+-]?\d{4,7}-\d{2}-\d{2}$",
    "timestamp": r"^[+-]?\d{4,7}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$",
    "timestamp_ntz": r"^[+-]?\d{4,7}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
}

#: Columns read beyond the schema's. A line with just as many fields too many is kept with its quotation marks set anew.
UNUSED_COLUMNS = 50


class CsvImport(NamedTuple):
    """What an import wrote: the typed rows, the lines set aside, and the lines per file."""

    rows: DataFrame
    rejected: DataFrame
    files: DataFrame


def exact_value(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, or null if it isn't exactly one."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DecimalType):
        pattern = rf"^[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?$"
    elif kind.simpleString() in PATTERNS:
        pattern = PATTERNS[kind.simpleString()]
    else:
        raise ValueError(f"CSV files can't hold values of type {kind.simpleString()}")
    return F.when(text.rlike(pattern), text.try_cast(kind))


def csv_lines(spark: SparkSession, folder: str, name_part: str, columns: list[str], textless: bool = False) -> DataFrame:
    """Lines of all CSV files below ``folder`` whose names contain ``name_part``: file, fields, line.

    ``fields`` holds the text of each column; an empty field is null, a quoted
    empty one is empty text. ``line`` is the original text. It is null for lines with
    just as many fields as are read at most; ``textless`` gives these only, written anew.
    """
    # The reader keeps a line's text only if its fields don't match the schema, so the schema is made too wide.
    unused = [f"{'_'.join(columns)}_{i}" for i in range(UNUSED_COLUMNS)]
    line = unused[0]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, *unused]])
    lines = (spark.read.schema(schema).option("header", False).option("multiLine", True).option("lineSep", "\n")
             .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", line)
             .option("nullValue", uuid.uuid4().hex).option("emptyValue", "").option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"*{name_part}*").csv(folder))
    fields = F.struct(*columns).alias("fields")
    file = F.col("_metadata.file_path").alias("file")
    if textless:
        return lines.where(F.col(line).isNull()).select(file, fields, F.to_csv(F.struct(*columns, *unused[1:])).alias("line"))
    return lines.select(file, fields, F.col(line).alias("line"))  # the reader is slow at columns that a line doesn't have


def import_csv(spark: SparkSession, folder: str, name_part: str, schema: T.StructType, target: str) -> CsvImport:
    """Load the CSV files whose names contain ``name_part`` into a table of ``schema`` below ``target``.

    Each file starts with a header that names the schema's columns in order; a
    file without it is an error that names the file, and nothing is left to be
    mistaken for its rows. Repeated lines stay repeated.
    """
    names = schema.names
    lines = csv_lines(spark, folder, name_part, names)
    fields = [F.col("fields")[c] for c in names]
    values = [exact_value(text, field.dataType) for text, field in zip(fields, schema.fields, strict=True)]
    unquoted = F.regexp_replace("line", r'"[^"]*"', "")
    whole = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) == len(names) - 1
    header = F.lit(True)
    for text, name in zip(fields, names, strict=True):
        header = header & text.eqNullSafe(F.lit(name))
    fits = whole
    for text, value in zip(fields, values, strict=True):
        fits = fits & (text.isNull() | value.isNotNull())
    outcome = F.when(F.col("line").isNull(), F.lit(TEXTLESS)).when(header & whole, F.lit("header")).when(fits, F.lit(LOADED)).otherwise(F.lit(REJECTED))
    row = F.struct(*[value.alias(name) for value, name in zip(values, names, strict=True)])
    kept = F.col("outcome") == LOADED
    (lines.select("file", outcome.alias("outcome"), "line", row.alias("row"))
     .select("file", "outcome", F.when(kept, F.col("row")).alias("row"), F.when(~kept, F.col("line")).alias("line"))
     .write.partitionBy("outcome").parquet(f"{target}/lines"))
    stored = spark.read.parquet(f"{target}/lines")
    if not stored.where(F.col("outcome") == TEXTLESS).isEmpty():
        (csv_lines(spark, folder, name_part, names, textless=True)
         .select("file", F.lit(REJECTED).alias("outcome"), F.lit(None).cast(stored.schema["row"].dataType).alias("row"), "line")
         .write.mode("append").partitionBy("outcome").parquet(f"{target}/lines"))
        stored = spark.read.parquet(f"{target}/lines").where(F.col("outcome") != TEXTLESS)
    files = stored.groupBy("file").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in ("header", LOADED, REJECTED)])
    files.write.parquet(f"{target}/files")
    files = spark.read.parquet(f"{target}/files")
    headless = files.where("header = 0").select("file").limit(5).collect()
    if headless:
        raise ValueError(f"no header {','.join(names)} in {', '.join(r.file for r in headless)}")
    return CsvImport(stored.where(kept).select("row.*"), stored.where(F.col("outcome") == REJECTED).select("file", "line"), files.drop("header"))
