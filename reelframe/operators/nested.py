"""Flattening of arbitrary nested JSON items.

The item type is inferred by a distributed aggregate
(``schema_of_variant_agg``) rather than on the driver, then every item is
read with that type and its objects are lifted into columns two levels
deep, names joined with '_'.  Arrays and objects deeper than that stay whole.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DecimalType, DoubleType, LongType, NullType, StringType, StructField, StructType, VariantType, _parse_datatype_string,
)

from reelframe.functions.jsonx import is_json_object


def infer_item_type(df: DataFrame, item: str) -> StructType:
    """Merged type of all JSON objects in column ``item``; other items don't count.

    Objects that repeat a key add nothing to the type, but are read with it.
    """
    return readable(seen_item_type(df, item))


def seen_item_type(df: DataFrame, item: str) -> StructType:
    """As ``infer_item_type``, but telling where only nulls or values of several types were seen, so it can be widened."""
    objects = df.where(F.ltrim(F.col(item)).startswith("{"))
    text = objects.select(F.schema_of_variant_agg(F.try_parse_json(F.col(item))).alias("t")).first()["t"]
    if not text or not text.startswith("OBJECT<") or text == "OBJECT<>":
        return StructType([])
    # Keys stand in backticks where they could be taken for something else.
    return _parse_datatype_string(re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", text))


def widened(known: DataType, new: DataType) -> DataType:
    """A type for the values of both; fields that are known keep their places, new ones follow."""
    if known == new or isinstance(new, NullType):
        return known
    if isinstance(known, NullType):
        return new
    if isinstance(known, StructType) and isinstance(new, StructType):
        added = {f.name: f.dataType for f in new.fields}
        fields = [(f.name, widened(f.dataType, added.pop(f.name, NullType()))) for f in known.fields] + list(added.items())
        return StructType([StructField(name, dtype) for name, dtype in fields])
    if isinstance(known, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widened(known.elementType, new.elementType))
    if all(isinstance(t, (LongType, DecimalType, DoubleType)) for t in (known, new)):
        if DoubleType() in (known, new):
            return DoubleType()
        digits = [(19, 0) if isinstance(t, LongType) else (t.precision - t.scale, t.scale) for t in (known, new)]
        whole, scale = (max(d) for d in zip(*digits))
        return DecimalType(whole + scale, scale) if whole + scale <= 38 else DoubleType()
    return VariantType()


def readable(item_type: StructType) -> StructType:
    """The type with text where only nulls, empty objects or values of several types were seen."""
    return StructType([StructField(f.name, _readable_part(f.dataType)) for f in item_type.fields])


def _readable_part(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType) and dtype.fields:
        return readable(dtype)
    if isinstance(dtype, ArrayType):
        return ArrayType(_readable_part(dtype.elementType))
    return StringType() if isinstance(dtype, (NullType, StructType, VariantType)) else dtype


def free_name(name: str, taken: set[str]) -> str:
    """``name``, numbered if a name that differs from it in case at most is taken; takes it."""
    found, n = name, 1
    while found.lower() in taken:
        n += 1
        found = f"{name}_{n}"
    taken.add(found.lower())
    return found


def _plain(dtype: DataType, level: int, max_level: int) -> DataType:
    """The same type with fields that can be told apart: numbered where they are lifted, else by their names."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_plain(dtype.elementType, max_level, max_level))
    if not isinstance(dtype, StructType):
        return dtype
    taken: set[str] = set()
    names = [f"f{n}" if level < max_level else free_name(f.name, taken) for n, f in enumerate(dtype.fields)]
    return StructType([StructField(n, _plain(f.dataType, level + 1, max_level)) for n, f in zip(names, dtype.fields)])


def flatten_nested(df: DataFrame, item: str, item_type: StructType, max_level: int = 2, keep: tuple = ()) -> DataFrame:
    """Columns of ``keep`` plus one column per flattened path of the parsed item.

    Keys may have any characters.  A column whose name another one has, in whatever case, gets a number: ``id`` and
    ``Id`` become ``id`` and ``Id_2``.  Of a repeated key the last value counts.  An item that is no JSON object keeps
    its row, with nulls.
    """
    if not item_type.fields:
        return df.select(*keep)
    # A cast between object types goes by position, so it renames fields that could not be named apart.
    parsed = F.from_json(F.when(is_json_object(F.col(item)), F.col(item)), item_type).cast(_plain(item_type, -1, max_level))
    taken = {c.lower() for c in keep}
    columns: list[Column] = []

    def lift(value: Column, dtype: DataType, name: str, level: int) -> None:
        if isinstance(dtype, StructType) and level < max_level:
            for n, field in enumerate(dtype.fields):
                lift(value[f"f{n}"], field.dataType, f"{name}_{field.name}" if name else field.name, level + 1)
        else:
            columns.append(value.alias(free_name(name, taken)))

    lift(F.col("_item"), item_type, "", -1)
    return df.select(*keep, parsed.alias("_item")).select(*keep, *columns)
