"""Strict JSON parsing, evaluated once per row."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    when,
)

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
_SENTINEL = f"seal{secrets.token_hex(6)}"


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. It cannot do that with the output of a single-row generator.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(fields)))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, ddl_type: str
) -> DataFrame:
    """Parse `text` into `output_col` as the struct or array type `ddl_type`.

    The result is null unless the input is exactly one complete JSON value of that type.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in a two-element array and accepted only if the second element is a random sentinel. Input that
    adds elements or closes the wrapper early displaces the sentinel.
    """
    wrapper = col(output_col)
    value = get(wrapper[_SENTINEL], 0)
    trailer = get(wrapper[_SENTINEL], 1)
    if ddl_type.startswith("struct<"):
        ddl_type = f"{ddl_type[:-1]}, {_SENTINEL}:boolean>"
        sentinel_json = f'{{"{_SENTINEL}":true}}'
        value = value.dropFields(_SENTINEL)
        has_sentinel = trailer[_SENTINEL]
    else:
        sentinel_json = f'["{_SENTINEL}"]'
        has_sentinel = get(trailer, 0).cast("string") == _SENTINEL
    wrapped_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    schema = f"{_SENTINEL} array<{ddl_type}>, corrupt string"
    parsed = with_columns_no_pushdown(
        df, **{output_col: from_json(wrapped_json, schema, _PARSER_OPTIONS)}
    )
    return parsed.withColumn(
        output_col, when(has_sentinel & wrapper["corrupt"].isNull(), value)
    )


def json_text(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    """Extract a JSON boolean from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
