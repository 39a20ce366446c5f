"""Read topic values as a broker holds them: framed records in Avro binary encoding.

A value is a zero byte, the 4-byte id of its schema and the record.  Fields have no
fixed width, so a record is read field by field; a whole batch of values advances
together, each at its own place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.sources.avro_records import column_names

NULL, UNFRAMED, FOREIGN_SCHEMA, CUT_SHORT = "null", "unframed", "foreign_schema", "cut_short"
#: Bytes of a frame; and the most bytes that a number takes.
FRAME, LONGEST = 5, {"long": 10, "int": 5}
SQL_TYPES = {"string": "string", "long": "bigint", "int": "int", "double": "double"}


class Cursor:
    """A place in each of many values that lie one behind the other in ``data``."""

    def __init__(self, values: list[bytes]):
        self.data = np.frombuffer(b"".join(values), np.uint8)
        sizes = np.array([len(v) for v in values], np.int64)
        self.ends = np.cumsum(sizes)
        self.at = self.ends - sizes
        self.whole = np.ones(len(values), bool)

    def skip(self, sizes) -> np.ndarray:
        """Go on by so many bytes and return where that began; values without that many are no longer whole."""
        begin = self.at
        self.whole &= (sizes >= 0) & (sizes <= self.ends - begin)
        self.at = np.where(self.whole, begin + sizes, begin)
        return begin

    def bytes_at(self, places: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` bytes from each place; zeros where a value isn't whole."""
        out = np.zeros((len(places), n), np.uint8)
        out[self.whole] = self.data[places[self.whole, None] + np.arange(n)]
        return out

    def number(self, kind: str) -> np.ndarray:
        """A number: seven bits to a byte, lowest first, the sign in the lowest bit."""
        found, left = np.zeros(len(self.at), np.uint64), np.flatnonzero(self.whole)
        for i in range(LONGEST[kind]):
            inside = self.at[left] < self.ends[left]
            self.whole[left[~inside]] = False
            left = left[inside]
            byte = self.data[self.at[left]]
            found[left] |= (byte & 127).astype(np.uint64) << np.uint64(7 * i)
            self.at[left] += 1
            left = left[byte > 127]
        self.whole[left] = False  # a number without an end
        signed = (found >> np.uint64(1)).astype(np.int64) ^ -(found & np.uint64(1)).astype(np.int64)
        if kind == "int":
            self.whole &= (signed >= -2**31) & (signed < 2**31)
        return signed

    def field(self, kind: str):
        if kind == "double":
            return self.bytes_at(self.skip(8), 8).view("<f8").ravel()
        if kind == "string":
            size = self.number("long")
            begin = self.skip(size)
            data = self.data.tobytes()
            return np.array([data[a:b].decode(errors="replace") if ok else None
                             for a, b, ok in zip(begin.tolist(), (begin + size).tolist(), self.whole.tolist(), strict=True)], object)
        return self.number(kind)


def read_values(values: list[bytes | None], fields: list[tuple[str, str]], schema_id: int) -> pd.DataFrame:
    """One row per value: ``reason`` why it holds no such record (or None), and the record's fields."""
    cursor = Cursor([value or b"" for value in values])
    frame = cursor.bytes_at(cursor.skip(FRAME), FRAME)
    framed = cursor.whole & (frame[:, 0] == 0)
    ours = framed & (frame[:, 1:].copy().view(">u4").ravel() == schema_id)
    cursor.whole &= ours
    columns = {name: cursor.field(kind) for name, kind in fields}
    missing = np.array([value is None for value in values], bool)
    reason = np.select([missing, ~framed, ~ours, ~cursor.whole], [NULL, UNFRAMED, FOREIGN_SCHEMA, CUT_SHORT], "")
    kept = reason == ""
    absent = {"f": pd.arrays.FloatingArray, "i": pd.arrays.IntegerArray}
    return pd.DataFrame({"reason": pd.Series(reason, dtype=object).where(~kept, None),
                         **{name: absent[column.dtype.kind](column, ~kept) if column.dtype.kind in absent
                            else pd.Series(column, dtype=object).where(kept, None) for name, column in columns.items()}})


def unframed(df: DataFrame, record: dict, schema_id: int, value: str = "value") -> DataFrame:
    """Replace column ``value`` by ``reason`` and the snake_case fields of the record it holds.

    ``reason`` is null for a complete record of schema ``schema_id``; bytes after it are
    ignored.  Otherwise it is one of null, unframed, foreign_schema and cut_short, and the
    fields are null.  A number that is too large for its type counts as cut short.
    """
    names = column_names(record)
    fields = [(names[field["name"]], field["type"]) for field in record["fields"]]
    kind = ", ".join(["reason string", *(f"{name} {SQL_TYPES[t]}" for name, t in fields)])

    @F.pandas_udf(kind)
    def read(values: pd.Series) -> pd.DataFrame:
        return read_values(values.tolist(), fields, schema_id)

    found = df.withColumn("_record", read(F.col(value)))
    others = [c for c in df.columns if c != value]
    return found.select(*others, "_record.*")
