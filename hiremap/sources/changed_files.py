"""Reading Parquet files whose columns and types changed over the years as one table.

The schema of every file is read from its footer. Files with equal schemas are read together; each
column gets a type that holds the values of all files, and is null where a file lacks it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from hiremap.sinks.storage import files_below

_READERS = 16  # footers read at a time
_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def wider(a: DataType, b: DataType) -> DataType:
    """A type that holds all values of both: exact where there is one, else text."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if {a, b} == {DateType(), TimestampType()}:
        return TimestampType()
    if a in _DIGITS and b in _DIGITS:
        return max(a, b, key=_DIGITS.get)
    if {a, b} == {FloatType(), DoubleType()} or (DoubleType() in (a, b) and {a, b} & {ByteType(), ShortType(), IntegerType()}):
        return DoubleType()
    exact = [t if isinstance(t, DecimalType) else DecimalType(_DIGITS[t], 0) if t in _DIGITS else None for t in (a, b)]
    if all(exact):
        scale = max(t.scale for t in exact)
        precision = scale + max(t.precision - t.scale for t in exact)
        return DecimalType(precision, scale) if precision <= 38 else StringType()
    return StringType()


def common_schema(schemas: Iterable[StructType]) -> dict[str, DataType]:
    """Every column of any schema, in the order of their first appearance, with a type for all."""
    out: dict[str, DataType] = {}
    for field in (f for schema in schemas for f in schema):
        out[field.name] = wider(out.get(field.name, NullType()), field.dataType)
    return out


def read_changed_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All rows of the Parquet files below ``folder``, and the type of each column in each file.

    A date becomes the midnight that begins it where other files hold timestamps. Files are compared by the
    names of their columns, whatever their order; a file without rows only adds its columns. The driver
    reads one footer for each file and keeps the schemas, not the rows.
    """
    files = sorted(f for f in files_below(spark, folder) if f.endswith(".parquet"))
    if not files:
        raise ValueError(f"no Parquet files below {folder}")
    with ThreadPool(_READERS) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, files)
    target = common_schema(schemas)
    alike: dict[str, list[int]] = defaultdict(list)
    for i, schema in enumerate(schemas):
        alike[schema.json()].append(i)

    def read(group: list[int]) -> DataFrame:
        rows = spark.read.schema(schemas[group[0]]).parquet(*[files[i] for i in group])
        return rows.select(*[(F.col(f"`{c}`") if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in target.items()])

    types = [(file, f.name, f.dataType.simpleString()) for file, schema in zip(files, schemas, strict=True) for f in schema]
    return reduce(DataFrame.unionAll, map(read, alike.values())), spark.createDataFrame(types, "fichier string, colonne string, type string")
