"""Column expressions shared by the text operators."""

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, preserving character offsets."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is reused or used in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def literal_array(rows: Sequence[Mapping], fields: str) -> Column:
    """Build a constant array of structs from a small number of config rows."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Build a small DataFrame of config rows that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_array(rows, fields)))
