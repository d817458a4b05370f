"""Keyed upserts into a relational table over JDBC.

Each batch (or micro-batch) is written to a staging table with Spark's JDBC
writer in bounded batches, then merged into the target in one database-side
``MERGE`` keyed on the primary key, so the target always holds the latest row
per key and a replayed batch changes nothing.  Failed statements are retried.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 16384
RETRIES = 3


def _connection(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def execute(spark: SparkSession, url: str, statements: list[str], props: dict | None = None,
            retries: int = RETRIES) -> None:
    """Run SQL statements in one transaction on the database, with retries."""
    props = props or {}
    for attempt in range(retries + 1):
        conn = _connection(spark, url, props)
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            for sql in statements:
                st.execute(sql)
            conn.commit()
            return
        except Exception:
            conn.rollback()
            if attempt == retries:
                raise
            time.sleep(0.5 * (attempt + 1))
        finally:
            conn.close()


def merge_sql(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A standard ``MERGE`` replacing the target row of each staged key.

    The staging table is created by Spark's JDBC writer, which quotes column
    names as given, so its columns are referenced quoted; target columns are
    referenced as plain identifiers.
    """
    on = " AND ".join(f't.{k} = s."{k}"' for k in keys)
    updates = ", ".join(f'{c} = s."{c}"' for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f's."{c}"' for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert(df: DataFrame, url: str, table: str, keys: list[str], props: dict | None = None,
           batch_rows: int = BATCH_ROWS, retries: int = RETRIES) -> None:
    """Replace the rows of ``table`` whose keys appear in ``df``, insert the others.

    ``df`` must hold at most one row per key.  The staging table is made anew
    each time, so a failed run can simply be repeated.
    """
    props = props or {}
    spark = df.sparkSession
    staging = f"{table}_STAGE"
    # Strings are staged as VARCHAR so they compare with the target's keys, as wide as the longest value.
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    longest = df.agg(*(F.max(F.length(c)) for c in texts)).first() if texts else []
    text_cols = ", ".join(f"{c} VARCHAR({n or 1})" for c, n in zip(texts, longest))
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", staging)
              .option("batchsize", batch_rows).options(**props))
    if text_cols:
        writer = writer.option("createTableColumnTypes", text_cols)
    writer.mode("overwrite").save()
    execute(spark, url, [merge_sql(table, staging, keys, df.columns)], props, retries)


def upsert_stream(df: DataFrame, url: str, table: str, keys: list[str], checkpoint: str,
                  props: dict | None = None, trigger: dict | None = None):
    """Start a stream that upserts every micro-batch of an updating result."""
    def each(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, url, table, keys, props)

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
