"""Fixed schemas of the records and of the landed topic tables.

Record schemas of the four record types the jobs exchange (Transaction,
Delivery, DeliveryBatch, WordCountRecord) and of the stock table.  Landed topics carry the arrival position ``seq``, the record time
``ts`` and the nullable record ``key`` in front of the record's fields.
"""

from pyspark.sql import types as T

PRODUCT_QUANTITY = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("quantity", T.IntegerType(), False),
])
ITEMS = T.ArrayType(PRODUCT_QUANTITY, containsNull=False)

TRANSACTION = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("shop_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("price", T.DoubleType(), False),
])

DELIVERY = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("shop_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("quantity", T.IntegerType(), False),
])

DELIVERY_BATCH = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("shop_id", T.LongType(), False),
    T.StructField("product_quantities", ITEMS, False),
])

WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
])

STOCK = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("shop_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("in_stock", T.IntegerType(), False),
    T.StructField("delivery_threshold", T.IntegerType(), False),
])

_ENVELOPE = [
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("key", T.StringType(), True),
]


def _nullable(schema: T.StructType) -> list[T.StructField]:
    return [T.StructField(f.name, f.dataType, True) for f in schema.fields]


# Landed topics: envelope columns, then the record's fields (nullable on read;
# validation decides what a missing field means).
SALE_TOPIC = T.StructType(_ENVELOPE + _nullable(TRANSACTION))
DELIVERY_TOPIC = T.StructType(_ENVELOPE + _nullable(DELIVERY))
TEXT_TOPIC = T.StructType(_ENVELOPE + [T.StructField("value", T.StringType(), True)])
WORD_COUNT_TOPIC = T.StructType(_ENVELOPE + _nullable(WORD_COUNT))
STOCK_TABLE = T.StructType(_nullable(STOCK))
POSTED_BODIES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

SALE_CAPTURE = T.StructType(_ENVELOPE + [
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("value", T.BinaryType(), True),
])
STOCK_CHANGES = T.StructType(_ENVELOPE + [T.StructField("sale_seq", T.LongType(), True)]
                             + _nullable(STOCK) + [T.StructField("removed", T.BooleanType(), True)])

# Output schemas shared by several jobs.
LEDGER_COLUMNS = ["seq", "ts", "transaction_id", "shop_id", "product_id", "quantity",
                  "stock_before", "stock_after", "reorder_quantity"]
