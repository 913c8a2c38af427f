"""Strict JSON checks as native Column expressions.

Spark's JSON reader is lenient in three ways that matter here: it ignores text after the
first value, it turns any token into a string when a string is declared, and its
variant parser refuses repeated object keys. The helpers below close those gaps without
leaving the JVM:

* a document is "one complete value" when an array of it and a marker parses to exactly
  these two elements (a bracket of the document's own that closes the array early loses
  the marker);
* fields are read as VARIANT leaves under a struct schema, so repeated keys resolve to
  the last value (as the struct reader does) while each leaf keeps its JSON type;
* `schema_of_variant` of a leaf names that JSON type (BIGINT, DECIMAL, DOUBLE, STRING,
  BOOLEAN, ARRAY<...>, OBJECT<...>, VOID for a JSON null).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader options: only standard JSON is accepted (no single quotes, no NaN literals).
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# Matched once from the start of the text; a search for white space at the end would try every gap.
_WITHOUT_EDGE_SPACE = r"(?s)^[ \t\r\n]*(.*[^ \t\r\n])"


def trim_json_space(text: Column) -> Column:
    """Text without JSON white space (space, tab, CR, LF) at both ends."""
    return F.regexp_extract(text, _WITHOUT_EDGE_SPACE, 1)


def is_blank(text: Column) -> Column:
    """True for null text, '' and text made only of white space."""
    return text.isNull() | ~text.rlike(r"\S")


def is_single_document(text: Column, kinds: str = "{[") -> Column:
    """True when the text, trimmed, is exactly one JSON object or array and nothing else.

    `kinds` limits the accepted top-level kinds: "{" for objects, "[" for arrays. The parsed
    array is named once, as generators and filters evaluate every mention of it anew.
    """
    marker = F.md5(text)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')), "array<string>", STRICT_JSON_OPTIONS)
    opens = F.substring(trim_json_space(text), 1, 1).isin(*kinds)
    return F.coalesce(opens & (F.slice(wrapped, 2, 2) == F.array(marker)), F.lit(False))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT hold objects that repeat a key, the last value counting, as in the struct reader."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_quoted_marked(document: Column, elements: Column, variants: Column) -> Column:
    """Array elements read as text, with an opening quote before those that are text themselves.

    Read as text, the elements `{...}` and `"{...}"` look the same. `variants` holds the same
    elements as VARIANT, which know their type. They are only looked at where the document
    has a quote in front of a brace, which is rare. Needs `allow_repeated_keys`.
    """
    marked = F.zip_with(
        elements, variants, lambda e, v: F.when(e.startswith("{") & (json_kind(v) == "STRING"), F.concat(F.lit('"'), e)).otherwise(e)
    )
    return F.when(document.rlike(r'"(\{|\\u007[bB])'), marked).otherwise(elements)


def json_kind(leaf: Column) -> Column:
    """The JSON type of a VARIANT leaf; null when the field is absent."""
    return F.schema_of_variant(leaf)


def _absent_or_null(leaf: Column) -> Column:
    return leaf.isNull() | (json_kind(leaf) == "VOID")


def kind_in(leaf: Column, allowed: Iterable[str]) -> Column:
    """True when the leaf is absent, JSON null, or one of the allowed kinds."""
    return _absent_or_null(leaf) | json_kind(leaf).isin(list(allowed))


def is_integer_leaf(leaf: Column) -> Column:
    """Absent, null or an integer written without fraction or exponent."""
    return kind_in(leaf, ["BIGINT"])


def is_number_leaf(leaf: Column) -> Column:
    """Absent, null or any JSON number (integers included)."""
    return _absent_or_null(leaf) | json_kind(leaf).isin("BIGINT", "DOUBLE") | json_kind(leaf).startswith("DECIMAL")


def is_text_leaf(leaf: Column) -> Column:
    return kind_in(leaf, ["STRING"])


def is_boolean_leaf(leaf: Column) -> Column:
    return kind_in(leaf, ["BOOLEAN"])


def is_integer_array_leaf(leaf: Column) -> Column:
    """Absent, null or an array whose elements are integers (or null)."""
    return kind_in(leaf, ["ARRAY<BIGINT>", "ARRAY<VOID>"])


def is_text_array_leaf(leaf: Column) -> Column:
    """Absent, null or an array whose elements are strings (or null)."""
    return kind_in(leaf, ["ARRAY<STRING>", "ARRAY<VOID>"])


CHECKS_BY_TYPE = {
    "bigint": is_integer_leaf,
    "double": is_number_leaf,
    "string": is_text_leaf,
    "boolean": is_boolean_leaf,
    "array<bigint>": is_integer_array_leaf,
    "array<string>": is_text_array_leaf,
}


def leaf_value(leaf: Column, ddl_type: str) -> Column:
    """The typed value of a checked VARIANT leaf (JSON null gives SQL null)."""
    return F.when(~_absent_or_null(leaf), leaf.cast(ddl_type))


def variant_struct_ddl(fields: Iterable[tuple[str, str]]) -> str:
    """A struct DDL whose leaves are VARIANT, for type-preserving field extraction."""
    return ", ".join(f"`{name}` variant" for name, _ in fields)


def fields_conform(parsed: Column, fields: Iterable[tuple[str, str]]) -> Column:
    """True when every leaf of `parsed` (a struct of VARIANT leaves) has its declared JSON type."""
    ok = F.lit(True)
    for name, ddl_type in fields:
        ok = ok & CHECKS_BY_TYPE[ddl_type](parsed[name])
    return ok


def kind_to_sql_type(kind: Column) -> Column:
    """Map a (merged) `schema_of_variant` kind to the narrowest SQL type name.

    Integers give bigint; decimals and exponents double; text, nulls and mixed kinds
    string; arrays recurse into their element kind, empty arrays giving array<string>.
    """
    mapped = kind
    mapped = F.regexp_replace(mapped, r"DECIMAL\([0-9]+,[0-9]+\)", "double")
    mapped = F.regexp_replace(mapped, "DOUBLE", "double")
    mapped = F.regexp_replace(mapped, "BIGINT", "bigint")
    mapped = F.regexp_replace(mapped, "BOOLEAN", "boolean")
    mapped = F.regexp_replace(mapped, "(VARIANT|VOID|STRING)", "string")
    mapped = F.regexp_replace(mapped, "ARRAY<", "array<")
    mapped = F.regexp_replace(mapped, "OBJECT<", "struct<")
    return mapped


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add `parsed` as column `name`, evaluated once per row.

    The value comes out of a generator (the explode of a one-element array). Filters on
    columns derived from it cannot be pushed below the generator, so the optimizer never
    copies the parse into each filter and projection that reads one of its fields.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))
