"""File scans and writes.

Delimited text is read with an explicit schema whenever one is known; inference is an
opt-in for one-off conversions. Scans that read many files do so in one scan with a
glob filter, never one scan per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True,
                      sample_ratio: float = 1.0, null_value: str | None = None) -> DataFrame:
    """Header-named CSV with column types inferred from the values.

    With the default ``null_value`` an empty field and empty text both read as NULL;
    extracts that mark NULL with a token of their own (``\\N``) keep empty text.
    """
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("samplingRatio", sample_ratio).option("multiLine", multi_line)
              .option("escape", '"').option("quote", '"'))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def scan_delivery(spark: SparkSession, folder: str, glob: str, schema: StructType | str, null_value: str = "\\N") -> DataFrame:
    """Headerless CSV files in ``folder`` whose names match ``glob``, bound to ``schema`` by position.

    The schema is that of the full extract that the delivery continues. Quoted fields may
    hold commas, doubled quotes and line breaks; ``null_value`` marks nulls, so empty text
    stays empty. A row with another number of fields, or a value that its column cannot
    hold, fails the read.
    """
    return (spark.read.schema(schema).option("pathGlobFilter", glob).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("nullValue", null_value)
            .option("columnPruning", False).option("mode", "FAILFAST").csv(folder))


def csv_to_parquet(spark: SparkSession, src: str, dst: str, compression: str = "snappy",
                   target_files: int | None = None, null_value: str | None = None) -> DataFrame:
    """Convert a CSV extract with a header into Parquet with inferred column types.

    Returns the written table read back. ``target_files`` bounds the number of output
    files; by default the scan's own split decides.
    """
    df = scan_csv_inferred(spark, src, null_value=null_value)
    if target_files:
        df = df.repartition(target_files)
    df.write.mode("errorifexists").option("compression", compression).parquet(dst)
    return spark.read.parquet(dst)
