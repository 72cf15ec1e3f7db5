"""Type tests and truthiness on parsed JSON (VARIANT) values, as SQL expressions.

Each helper takes the SQL text of a VARIANT expression and returns SQL
text, so a whole body's checks reach the JVM in one ``selectExpr`` call
instead of one call per function.  The functions are Spark's own:
``try_parse_json``, ``variant_get``, ``schema_of_variant``,
``try_variant_get``, ``is_variant_null`` and ``to_json``.
"""

from __future__ import annotations

# Spark's names of the JSON number kinds other than DECIMAL(p, s).
_NUMERIC_KINDS = "'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE'"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parse(text_sql: str) -> str:
    """Parse JSON text into a VARIANT; null for empty, truncated or bad text."""
    return f"try_parse_json({text_sql})"


def field(v: str, path: str) -> str:
    """The VARIANT at ``path``: SQL null when absent, a JSON null when null."""
    return f"variant_get({v}, '{path}', 'variant')"


def is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"


def is_json_null(v: str) -> str:
    return f"coalesce(is_variant_null({v}), false)"


def is_number(v: str) -> str:
    kind = f"schema_of_variant({v})"
    return f"coalesce({kind} IN ({_NUMERIC_KINDS}) OR startswith({kind}, 'DECIMAL'), false)"


def as_double(v: str) -> str:
    return f"try_variant_get({v}, '$', 'double')"


def is_integral(v: str) -> str:
    """A JSON number with no fractional part: ``2`` and ``2.0`` alike."""
    d = as_double(v)
    return f"({is_number(v)} AND coalesce({d} = floor({d}), false))"


def is_string(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'STRING', false)"


def present_and_typed(v: str, type_test) -> str:
    """True when the value exists and is either JSON null or passes ``type_test``."""
    return f"({v} IS NOT NULL AND ({is_json_null(v)} OR {type_test(v)}))"


def truthy(v: str) -> str:
    """Python truthiness of a JSON value, as 0 or 1 (null for an absent value).

    ``false``, ``null``, numeric zero, ``""``, ``[]`` and ``{}`` are falsy;
    everything else, including ``"false"``, ``-1`` and ``[0]``, is truthy.
    """
    falsy = (f"(to_json({v}) IN ('false', 'null', '\"\"', '[]', '{{}}') "
             f"OR ({is_number(v)} AND {as_double(v)} = 0.0))")
    return f"CASE WHEN {v} IS NULL THEN CAST(NULL AS INT) WHEN {falsy} THEN 0 ELSE 1 END"
