"""Avro import and export of the record types, under fixed schemas.

Records travel inside an envelope that carries the arrival position ``seq``
next to the record itself, the way a topic carries an offset beside each
value.  A null in a required field fails the export: Spark's Avro writer
refuses to write a null into a non-null Avro type, so broken records are never
written.

The Avro data source ships with Spark but is not registered under the short
name ``avro`` in every build, so it is addressed by its class name.
"""

from __future__ import annotations

import json
import struct
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
NAMESPACE = "shelfstream.records"

# Record schemas: names, field names, types and defaults of the four record types.
TRANSACTION = {
    "type": "record", "name": "Transaction", "namespace": NAMESPACE,
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "shopId", "type": "long"},
        {"name": "productId", "type": "long"},
        {"name": "quantity", "type": "int"},
        {"name": "price", "type": "double"},
    ],
}
DELIVERY = {
    "type": "record", "name": "Delivery", "namespace": NAMESPACE,
    "fields": [
        {"name": "id", "type": "string", "default": "id"},
        {"name": "shopId", "type": "long"},
        {"name": "productId", "type": "long"},
        {"name": "quantity", "type": "int"},
    ],
}
PRODUCT_QUANTITY = {
    "type": "record", "name": "ProductQuantity", "namespace": NAMESPACE,
    "fields": [{"name": "productId", "type": "long"}, {"name": "quantity", "type": "int"}],
}
DELIVERY_BATCH = {
    "type": "record", "name": "DeliveryBatch", "namespace": NAMESPACE,
    "fields": [
        {"name": "id", "type": "string", "default": "id"},
        {"name": "shopId", "type": "long", "default": -1},
        {"name": "productQuantities", "type": {"type": "array", "items": PRODUCT_QUANTITY}, "default": []},
    ],
}
WORD_COUNT = {
    "type": "record", "name": "WordCountRecord", "namespace": NAMESPACE,
    "fields": [{"name": "word", "type": "string"}, {"name": "count", "type": "long"}],
}

# snake_case column -> camelCase Avro field, per record type.
_FIELDS = {
    "Transaction": [("id", "id"), ("shop_id", "shopId"), ("product_id", "productId"),
                    ("quantity", "quantity"), ("price", "price")],
    "Delivery": [("id", "id"), ("shop_id", "shopId"), ("product_id", "productId"), ("quantity", "quantity")],
    "DeliveryBatch": [("id", "id"), ("shop_id", "shopId"), ("product_quantities", "productQuantities")],
    "WordCountRecord": [("word", "word"), ("count", "count")],
}


# Types of columns whose inner fields are named differently on the two sides.
_NESTED = {"product_quantities": ("array<struct<productId:bigint,quantity:int>>",
                                  "array<struct<product_id:bigint,quantity:int>>")}


def column_names(record: dict) -> dict[str, str]:
    """Avro field name -> snake_case column."""
    return {avro: col for col, avro in _FIELDS[record["name"]]}


def _value(record: dict) -> Column:
    """The record as a struct with its Avro field names, from snake_case columns."""
    return F.struct(*[(F.col(col).cast(_NESTED[col][0]) if col in _NESTED else F.col(col)).alias(avro)
                      for col, avro in _FIELDS[record["name"]]])


def _columns(record: dict) -> list[Column]:
    """Snake_case columns from the Avro fields of the struct ``value``."""
    return [(F.col(f"value.{avro}").cast(_NESTED[col][1]) if col in _NESTED else F.col(f"value.{avro}")).alias(col)
            for col, avro in _FIELDS[record["name"]]]


def fill_defaults(df: DataFrame, record: dict) -> DataFrame:
    """Complete records whose absent (null) fields have a default in their schema.

    Adds ``missing_field``: the first absent field that has no default, by its
    column name, or null for a complete record.
    """
    names = column_names(record)
    required, filled = [], {}
    for field in record["fields"]:
        col = names[field["name"]]
        if "default" in field:
            default = F.from_json(F.lit(json.dumps(field["default"])), df.schema[col].dataType) \
                if col in _NESTED else F.lit(field["default"]).cast(df.schema[col].dataType)
            filled[col] = F.coalesce(col, default)
        else:
            required.append(F.when(F.col(col).isNull(), F.lit(col)))
    missing = F.coalesce(*required) if required else F.lit(None).cast("string")
    return df.withColumns({**filled, "missing_field": missing})


def _varint(number: int) -> bytes:
    """A long as Avro writes it: the sign in the lowest bit, seven bits to a byte, lowest first."""
    rest, out = (number << 1) ^ (number >> 63), bytearray()
    while rest > 127:
        out.append(rest & 127 | 128)
        rest >>= 7
    return bytes([*out, rest])


def _text(value: str) -> bytes:
    data = value.encode()
    return _varint(len(data)) + data


_BINARY = {"string": _text, "long": _varint, "int": _varint, "double": partial(struct.pack, "<d")}


def framed(df: DataFrame, record: dict, schema_id: int, out: str = "value") -> DataFrame:
    """Add column ``out``: the record in Avro binary encoding behind a zero byte and its 4-byte schema id.

    This is how a schema registry's producers frame a topic's values.  Only
    records with plain fields are encoded.  Spark's own ``to_avro`` needs a
    package that not every cluster loads.
    """
    head = struct.pack(">bI", 0, schema_id)
    writers = [_BINARY[field["type"]] for field in record["fields"]]

    @F.pandas_udf("binary")
    def encode(values: pd.DataFrame) -> pd.Series:
        columns = [values[name].tolist() for name in values.columns]
        return pd.Series([head + b"".join(write(v) for write, v in zip(writers, row, strict=True))
                          for row in zip(*columns, strict=True)], dtype=object)

    return df.withColumn(out, encode(_value(record)))


def export_plain(df: DataFrame, path: str, record: dict) -> None:
    """Write bare records, without an envelope, to a new path."""
    (df.select(_value(record).alias("value")).select("value.*")
     .write.mode("errorifexists").format(AVRO).option("avroSchema", json.dumps(record)).save(path))


def import_plain(spark: SparkSession, path: str, record: dict) -> DataFrame:
    """Read bare records back as snake_case columns."""
    df = spark.read.format(AVRO).option("avroSchema", json.dumps(record)).load(path)
    return df.select(F.struct("*").alias("value")).select(*_columns(record))


def envelope(record: dict) -> dict:
    return {"type": "record", "name": record["name"] + "Envelope", "namespace": NAMESPACE,
            "fields": [{"name": "seq", "type": "long"}, {"name": "value", "type": record}]}


def export_records(df: DataFrame, path: str, record: dict) -> None:
    """Write ``df`` (seq plus the record's snake_case columns) as Avro envelopes to a new path."""
    (df.select(F.col("seq").cast("long").alias("seq"), _value(record).alias("value"))
     .write.mode("errorifexists").format(AVRO)
     .option("avroSchema", json.dumps(envelope(record))).save(path))


def import_records(spark: SparkSession, path: str, record: dict) -> DataFrame:
    """Read Avro envelopes back as seq plus the record's snake_case columns."""
    df = spark.read.format(AVRO).option("avroSchema", json.dumps(envelope(record))).load(path)
    return df.select("seq", *_columns(record))


def keyed_envelope(record: dict) -> dict:
    return {"type": "record", "name": record["name"] + "Keyed", "namespace": NAMESPACE,
            "fields": [{"name": "key", "type": "string"}, {"name": "value", "type": record}]}


def export_keyed(df: DataFrame, path: str, record: dict, key: str) -> None:
    """Write records keyed by column ``key`` (as on a keyed, compactable topic) to a new path."""
    (df.select(F.col(key).cast("string").alias("key"), _value(record).alias("value"))
     .write.mode("errorifexists").format(AVRO)
     .option("avroSchema", json.dumps(keyed_envelope(record))).save(path))


def import_keyed(spark: SparkSession, path: str, record: dict) -> DataFrame:
    """Read keyed records back as key plus the record's snake_case columns."""
    df = spark.read.format(AVRO).option("avroSchema", json.dumps(keyed_envelope(record))).load(path)
    return df.select("key", *_columns(record))
