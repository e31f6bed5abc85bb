"""Strict parsing of JSON objects and their top-level fields.

``from_json`` coerces types and accepts trailing text, which hides the errors that must be distinguished
here. Variants preserve the original type of each value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, split, try_variant_get, when

from viewtally.operators.frames import with_columns_once

LONG, STRING = "BIGINT", "STRING"
# Fast-path values that need no parser: integers guaranteed to fit in 64 bits, and strings without escapes.
_SIMPLE_VALUE_PATTERNS = {
    LONG: r"-?(?:0|[1-9][0-9]{0,17})",
    STRING: r'"[^"\\\x00-\x1F]*+"',
}


def with_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add ``fields``, a map of name to variant that is null unless ``text`` is exactly one JSON object.

    Enables duplicate variant keys on the Spark session, so a repeated key takes its last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one value. Parse [text, hash of text], using the hash as a sentinel to detect trailing text.
    parsed_df = df.withColumn("json", text).withColumn(
        "fields", expr("try_parse_json(concat('[', json, ',', xxhash64(json), ']'))")
    )
    is_single_value = expr("try_variant_get(fields, '$[1]', 'bigint') = xxhash64(json)")
    fields = when(
        is_single_value, try_variant_get("fields", "$[0]", "map<string,variant>")
    )
    return with_columns_once(parsed_df, fields=fields).drop("json")


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant, where ``long`` is an integer literal that fits in 64 bits."""
    return expr(f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'long' WHEN 'VOID' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END""")


def with_json_record(
    df: DataFrame, text: Column, schema: Mapping[str, str]
) -> DataFrame:
    """Add ``record``, a struct of the ``schema`` fields that is null unless ``text`` is one JSON object.

    Missing, null or mistyped fields become null; ``is_mistyped`` flags any type mismatch.
    Nearly all lines contain only the schema fields, in order and without escapes. Those take a fast path
    that splits on quotes, which is several times faster than parsing; the rest fall back to the parser.
    """
    fields_pattern = ", ?".join(
        f'"{name}": ?{_SIMPLE_VALUE_PATTERNS[data_type]}'
        for name, data_type in schema.items()
    )
    tokenized_df = df.withColumn(
        "pieces", when(text.rlike(rf"\A\{{{fields_pattern}\}}\z"), split(text, '"'))
    )
    parsed_df = with_json_fields(tokenized_df, when(isnull("pieces"), text))
    record = expr(
        f"CASE WHEN pieces IS NOT NULL THEN {_record_sql_from_tokens(schema)}"
        f" WHEN fields IS NOT NULL THEN {_record_sql_from_fields(schema)} END"
    )
    return with_columns_once(parsed_df, record=record).drop("pieces", "fields")


def _record_sql_from_tokens(schema: Mapping[str, str]) -> str:
    field_exprs, name_index = [], 1
    for name, data_type in schema.items():
        if data_type == STRING:
            field_exprs.append(f"pieces[{name_index + 2}] AS `{name}`")
            name_index += 4
        else:
            field_exprs.append(
                f"bigint(btrim(pieces[{name_index + 1}], ':, }}')) AS `{name}`"
            )
            name_index += 2
    return f"struct({', '.join(field_exprs)}, false AS is_mistyped)"


def _record_sql_from_fields(schema: Mapping[str, str]) -> str:
    field_exprs, mismatch_checks = [], []
    for name, data_type in schema.items():
        actual_type = f"schema_of_variant(fields['{name}'])"
        field_exprs.append(
            f"if({actual_type} = '{data_type}', try_cast(fields['{name}'] AS {data_type}), NULL) AS `{name}`"
        )
        mismatch_checks.append(f"{actual_type} NOT IN ('{data_type}', 'VOID')")
    return f"struct({', '.join(field_exprs)}, ({' OR '.join(mismatch_checks)}) IS TRUE AS is_mistyped)"
