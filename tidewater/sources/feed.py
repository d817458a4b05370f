"""Decoding message-bus records: CSV and JSON sensor payloads with quarantine.

Records carry the bus metadata (topic, partition, offset, key, append time)
and a text ``value``.  Every parser returns the typed rows together with a
``valid`` flag, so callers split one decoded DataFrame into the clean output
and the quarantine of records that cannot be read — nothing is silently
dropped and no row is parsed twice.

JSON is parsed into Spark's VARIANT type, which keeps each field's JSON type:
an integer, a string holding digits and a null are told apart exactly, in
the JVM, without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_TEXT = r"\A-?[0-9]+\z"
INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def csv_fields(value: Column) -> Column:
    """Split on every comma, keeping empty fields (no quoting, no header)."""
    return F.split(value, ",", -1)


def int_text(text: Column, kind: str) -> Column:
    """``text`` as an integer of ``kind`` when it is a plain base-10 number that fits, else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(kind))


def parse_sensor_csv(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``ts`` (bigint), ``vc`` (int) and ``valid`` from ``id,ts,vc`` text.

    Valid when there are exactly three fields, a non-empty id, and ts and vc
    are base-10 integers fitting 64 and 32 bits.
    """
    f = csv_fields(F.col(value_col))
    parsed = records.withColumn("_f", f).select(
        "*", F.get("_f", 0).alias("id"),
        int_text(F.get("_f", 1), "bigint").alias("ts"),
        int_text(F.get("_f", 2), "int").alias("vc"))
    valid = ((F.size("_f") == 3) & (F.length("id") > 0)
             & F.col("ts").isNotNull() & F.col("vc").isNotNull())
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def _jtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_sensor_json(records: DataFrame, value_col: str = "value",
                      require_fields: bool = True) -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``valid`` from a JSON object value.

    The value must be a JSON object (field order and extra fields do not
    matter).  ``vc`` may be an integer, a string holding a base-10 integer, null
    or missing.  ``ts`` must be a JSON integer and ``id`` a string; with
    ``require_fields=False`` both may also be null or missing.
    """
    v = F.try_parse_json(F.col(value_col))
    d = records.withColumn("_v", v)
    vv = F.col("_v")
    id_t, ts_t, vc_t = _jtype(vv, "$.id"), _jtype(vv, "$.ts"), _jtype(vv, "$.vc")
    vc_text = F.try_variant_get(vv, "$.vc", "string")
    vc = (F.when(vc_t.isin(*INT_TYPES), F.try_variant_get(vv, "$.vc", "int"))
          .when(vc_t == "STRING", int_text(vc_text, "int")))
    vc_ok = (vc_t.isNull() | (vc_t == "VOID") | vc.isNotNull())
    id_ok, ts_ok = id_t == "STRING", ts_t.isin(*INT_TYPES)
    if not require_fields:
        id_ok, ts_ok = (t.isNull() | (t == "VOID") | ok for t, ok in ((id_t, id_ok), (ts_t, ts_ok)))
    is_obj = F.coalesce(F.schema_of_variant(vv).startswith("OBJECT"), F.lit(False))
    out = d.select("*",
                   F.when(id_t == "STRING", F.try_variant_get(vv, "$.id", "string")).alias("id"),
                   F.when(ts_t.isin(*INT_TYPES), F.try_variant_get(vv, "$.ts", "bigint")).alias("ts"),
                   vc.alias("vc"))
    valid = is_obj & F.coalesce(ts_ok & vc_ok & id_ok, F.lit(False))
    return out.withColumn("valid", valid).drop("_v")


def json_int_field(value: Column, field: str) -> Column:
    """Top-level ``field`` of a JSON object text when it is a JSON integer, else null."""
    v = F.try_parse_json(value)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    t = _jtype(v, f"$.{field}")
    return F.when(is_obj & t.isin(*INT_TYPES), F.try_variant_get(v, f"$.{field}", "bigint"))


def split_valid(parsed: DataFrame, keep: list[str], quarantine_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``keep`` columns, invalid rows with ``quarantine_cols``)."""
    return (parsed.where(F.col("valid")).select(*keep),
            parsed.where(~F.col("valid")).select(*quarantine_cols))
