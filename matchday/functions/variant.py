"""Reading untrusted provider JSON through Spark's VARIANT type.

Documents are parsed once with ``try_parse_json``; paths are then read with
``try_variant_get`` so that a node of the wrong shape reads as absent while
its siblings survive. Everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.functions import text


def _path(path: str) -> str:
    return "$" if not path else "$." + path


def node(v: Column, path: str) -> Column:
    """The variant at a path; SQL NULL when absent."""
    return F.try_variant_get(v, _path(path), "variant")


def kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def scalar_text(v: Column | str, path: str) -> Column:
    """A scalar node as text (numbers as their digits); objects, arrays and
    JSON null read as null. ``v`` may be a column name (one SQL expression)."""
    if isinstance(v, str):
        n = f"try_variant_get({text.quoted(v)}, '{_path(path)}', 'variant')"
        container = f"(schema_of_variant({n}) LIKE 'OBJECT%' OR schema_of_variant({n}) LIKE 'ARRAY%')"
        return F.expr(f"CASE WHEN {n} IS NOT NULL AND NOT {container} "
                      f"THEN try_variant_get({n}, '$', 'string') END")
    n = F.try_variant_get(v, _path(path), "variant")
    schema = F.schema_of_variant(n)
    is_container = schema.startswith("OBJECT") | schema.startswith("ARRAY")
    return F.when(n.isNotNull() & ~is_container, F.try_variant_get(n, "$", "string"))


def clean(v: Column, path: str) -> Column:
    """Provider cleaning of a node: its text, stripped; blank, none, nan or
    null in any case become null."""
    return text.clean_text(scalar_text(v, path))


def array_of(v: Column, path: str) -> Column:
    """The array at a path as array<variant>; anything else reads as null."""
    return F.try_variant_get(v, _path(path), "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return F.try_variant_get(v, _path(path), "variant").isNotNull()


def json_null(v: Column, path: str) -> Column:
    """True when the key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(v, _path(path), "variant")), F.lit(False))
