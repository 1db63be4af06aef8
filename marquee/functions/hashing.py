"""Term hashing that matches the JVM's ``String.hashCode``.

The plot index spreads terms over a fixed number of buckets with
``h = 31 * h + c`` over the UTF-16 code units of the term, wrapped to signed 32 bits, and
then ``h mod num_features`` taken non-negative. Spark's own ``hash`` (Murmur3) gives other
buckets, so the fold is written out here as a SQL higher-order function. It runs once per
distinct term, never per term occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import col_of

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def jvm_string_hash(c: Column | str) -> Column:
    """Signed 32-bit ``String.hashCode`` of a string column, as a bigint."""
    units_hex = F.hex(F.encode(col_of(c), "UTF-16BE"))
    n_units = F.length(units_hex) / 4
    positions = F.sequence(F.lit(0), (n_units - 1).cast("int"))
    unsigned = F.aggregate(
        F.when(n_units > 0, positions).otherwise(F.array().cast("array<int>")),
        F.lit(0).cast("long"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(units_hex, i * 4 + 1, 4), 16, 10).cast("long"),
            F.lit(_TWO_32),
        ),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def string_hash(text: str) -> int:
    """The same hash of one Python string."""
    h = 0
    for unit in memoryview(text.encode("utf-16-le", "surrogatepass")).cast("H"):
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - _TWO_32 if h >= _TWO_31 else h


def hash_bucket(c: Column | str, num_features: int = 10000) -> Column:
    """Bucket of a term: its JVM string hash modulo ``num_features``, non-negative, as int."""
    return F.pmod(jvm_string_hash(c), F.lit(num_features)).cast("int")
