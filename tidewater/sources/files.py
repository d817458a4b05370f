"""Text and CSV files: read lines, parse delimited text, read and write CSV tables.

CSV tables here have no header and no quoting, and their schema is always
declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import new_folder


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line (column ``line``), as a batch or a file stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def parse_delimited(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                    sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` and cast the fields by position to ``schema``.

    Adds ``valid``: false when the field count differs or a field does not
    cast, so bad lines can be quarantined instead of failing the job.
    """
    parts = F.split(F.col(line_col), sep, -1)
    cols = [F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    typed = lines.select("*", *cols)
    ok = F.size(parts) == len(schema.fields)
    for i, f in enumerate(schema.fields):
        ok = ok & (F.col(f.name).isNotNull() | (F.get(parts, i) == ""))
    return typed.withColumn("valid", F.coalesce(ok, F.lit(False)))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False) -> DataFrame:
    """A headerless CSV table with a declared schema; bad numbers fail the read."""
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("header", "false").option("mode", "FAILFAST")
            .option("quote", "\u0000").csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append rows as headerless, unquoted CSV files; a null is an empty field."""
    (df.write.mode(mode).option("header", "false").option("quote", "\u0000")
     .option("emptyValue", "").csv(path))


def stream_csv(df: DataFrame, path: str, checkpoint: str):
    """Start a stream appending rows as headerless CSV files to ``path``."""
    return (df.writeStream.format("csv").option("header", "false").option("quote", "\u0000")
            .option("path", path).option("checkpointLocation", checkpoint).outputMode("append").start())


def deliver(outputs: dict[str, DataFrame], folder: str | None = None) -> dict[str, DataFrame]:
    """Write the outputs of a job as one Parquet table each, and return what was written.

    The tables lie below ``folder``, which must not hold them yet, or else below a new one in the shared checkpoint folder.
    """
    spark = next(iter(outputs.values())).sparkSession
    folder = folder or new_folder(spark, "outputs")
    for name, rows in outputs.items():
        rows.write.parquet(f"{folder}/{name}")
    return {name: spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in outputs.items()}
