"""The landing zone: one row per landed file, whole document in ``content``.

Documents are parsed in place with ``try_parse_json`` (VARIANT), so a file
that does not parse, or a node of the wrong shape, loses only its own rows.
A document too large for one VARIANT keeps each element of its main array as a
value of its own.
Each document is one row, so parsing is spread over the cluster by file;
element positions come from ``posexplode`` inside the row and need no
shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import text
from matchday.functions import variant as V

_log = logging.getLogger(__name__)

PROVIDER_ROOTS = ("landing/api_football/", "landing/football_data/")
SCHEDULE_ROOT = "landing/schedule/"

# Main array of each provider document: provider A wraps everything in
# 'response'; provider B names the array after the endpoint.
_MAIN_KEY_A = "response"
_MAIN_KEYS_B = ("matches", "teams", "standings")


# Follows each document inside the array that it is parsed in.
_END = "end of document"


def _one_value(content: Column) -> Column:
    """A text as VARIANT when it is exactly one valid JSON value, else null.

    The parser stops after the first value and ignores what follows. Inside an
    array, a second value or stray text breaks the array or displaces the mark
    behind the document.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), content, F.lit(f',"{_END}"]')))
    # The lambda keeps the document from being parsed for each use.
    alone = lambda a: (F.try_variant_get(a, "$[1]", "string") == _END) & F.try_variant_get(a, "$[2]", "variant").isNull()
    checked = F.transform(F.array(inside), lambda a: F.when(alone(a), F.try_variant_get(a, "$[0]", "variant")))
    return F.get(checked, F.lit(0))


# One VARIANT holds at most 128 MiB. Its offsets can take several times the
# room of short numbers in the text, so smaller texts can pass that limit too.
_FITS_ONE_VALUE = 16 * 1024 * 1024

# What a large document is read for: its main array, under its key or as the
# whole document, and the fields beside that array.
_WHOLE = "list"
_MAIN_ARRAYS = (_WHOLE, _MAIN_KEY_A, *_MAIN_KEYS_B)
_BESIDE = ("name", "competition")
_BROKEN = "_corrupt_record"
_PARTS = ", ".join([f"{key} array<variant>" for key in _MAIN_ARRAYS]
                   + [f"{key} variant" for key in _BESIDE] + [f"{_BROKEN} string"])


def in_parts(content: Column) -> Column:
    """A JSON text's main arrays and the fields beside them, one VARIANT for each
    element and field; null unless the text is exactly one valid JSON value.

    Only single elements have to fit a VARIANT. A text with a main key that
    holds something other than an array gives null.
    """
    is_list = F.ltrim(content).startswith("[")
    named = F.when(is_list, F.concat(F.lit(f'{{"{_WHOLE}":'), content, F.lit("}"))).otherwise(content)
    parts = F.from_json(named, _PARTS, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                                        "columnNameOfCorruptRecord": _BROKEN})
    # Readers ignore what follows the first value. A text that ends an array early
    # has the same length with and without one more element behind it.
    alone = ((F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), content, F.lit(",0]"))) == 2))
    read = F.transform(F.array(parts), lambda p: F.when(p[_BROKEN].isNull(), p))
    return F.when(alone, F.get(read, F.lit(0)))


def parsed(landed: DataFrame) -> DataFrame:
    """The landing table with each document parsed once into ``doc`` (VARIANT,
    null when it does not parse) in place of its text.

    For a document too large for one VARIANT, ``doc`` holds only the fields
    beside its main array, and ``parts`` the array's elements; it is null for
    all others. :func:`elements` reads the array of either.

    Every function here accepts either form. A run that reads the landing
    zone many times (a full refresh plans about ten adapters over it) parses
    it once with this and checkpoints the result.

    Documents are long and few, so a file holds them in one part that a single
    task would parse. They are dealt to all tasks first.
    """
    if "doc" in landed.columns:
        return landed
    once = landed.repartition("path").select("path", "modified_at", "size", "content", _one_value(F.col("content")).alias("whole"))
    large = F.col("whole").isNull() & (F.octet_length("content") > _FITS_ONE_VALUE)
    cut = once.select("path", "modified_at", "size", "whole", F.when(large, in_parts(F.col("content"))).alias("parts"))
    beside = F.when(F.col("parts")[_WHOLE].isNotNull(), F.lit("[]")).otherwise(
        F.to_json(F.struct(*[F.col("parts")[key].alias(key) for key in _BESIDE])))
    return cut.select("path", "modified_at", "size", "parts", F.coalesce(
        "whole", F.when(F.col("parts").isNotNull(), F.try_parse_json(beside))).alias("doc"))


def elements(key: str = _WHOLE) -> Column:
    """The array under a key of a parsed document, or the document itself as an
    array, as array<variant>; anything else reads as null."""
    whole = F.try_variant_get("doc", "$", "array<variant>") if key == _WHOLE else V.array_of(F.col("doc"), key)
    cut = F.transform(F.col("parts")[key], lambda e: F.coalesce(e, F.parse_json(F.lit("null"))))
    return F.coalesce(cut, whole)


def with_path_parts(landed: DataFrame) -> DataFrame:
    """Add provider, document_set, file name and endpoint derived from the path."""
    seg = F.split(F.col("path"), "/")
    file_name = F.element_at(seg, -1)
    return landed.select(
        "*",
        F.element_at(seg, 2).alias("provider"),
        F.when(F.size(seg) >= 4, F.element_at(seg, -2)).alias("document_set"),
        file_name.alias("file_name"),
        F.lower(F.regexp_replace(file_name, r"\.[^.]*$", "")).alias("endpoint"))


def _is_provider_json(path: Column) -> Column:
    under = path.startswith(PROVIDER_ROOTS[0]) | path.startswith(PROVIDER_ROOTS[1])
    return under & F.lower(path).endswith(".json")


def raw_payloads(landed: DataFrame) -> DataFrame:
    """Catalogue of provider documents: provider, set, endpoint, parses, shape."""
    docs = with_path_parts(parsed(landed).where(_is_provider_json(F.col("path"))))
    doc = F.col("doc")
    k = V.kind(doc)
    top = F.when(k.isin("object", "array"), k).when(k.isNotNull(), F.lit("scalar"))
    return docs.select(
        "path", "provider", "document_set", "endpoint",
        doc.isNotNull().alias("parses"),
        top.alias("top_level"),
        F.col("size").cast("bigint").alias("size"),
    )


# The same catalogue in DuckDB SQL over the landed_files table.
RAW_PAYLOADS_SQL = """
SELECT path,
       split_part(path, '/', 2) AS provider,
       CASE WHEN len(string_split(path, '/')) >= 4 THEN string_split(path, '/')[-2] END AS document_set,
       lower(regexp_replace(string_split(path, '/')[-1], '\\.[^.]*$', '')) AS endpoint,
       coalesce(json_valid(content), false) AS parses,
       CASE WHEN coalesce(json_valid(content), false) THEN
            CASE json_type(content::JSON) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'scalar' END
       END AS top_level,
       size
FROM landed_files
WHERE (starts_with(path, 'landing/api_football/') OR starts_with(path, 'landing/football_data/'))
  AND lower(path) LIKE '%.json'
"""


def provider_documents(landed: DataFrame, provider: str, endpoint: str) -> DataFrame:
    """Documents of one provider endpoint: path, document_set, doc, parts.

    Those that don't parse have a null ``doc`` and no elements. A filter on it
    would be pushed below the parsing and parse every text again.
    """
    docs = with_path_parts(parsed(landed).where(
        F.col("path").startswith(f"landing/{provider}/") & F.lower(F.col("path")).endswith(".json")))
    return (docs.where(F.col("endpoint") == endpoint)
            .select("path", "document_set", "doc", "parts"))


def nested_elements(landed: DataFrame) -> DataFrame:
    """Elements of each provider document's main array, with their JSON kind.

    Provider A's main array is 'response'; provider B's is the key named like
    the file ('matches', 'teams', 'standings'). Documents of any other shape
    give no rows and leave the rest untouched.
    """
    docs = with_path_parts(parsed(landed).where(_is_provider_json(F.col("path"))))
    main_a = elements(_MAIN_KEY_A)
    main_b = F.coalesce(*[F.when(F.col("endpoint") == key, elements(key)) for key in _MAIN_KEYS_B])
    arr = F.when(F.col("provider") == "api_football", main_a).otherwise(main_b)
    exploded = docs.select("path", F.posexplode(arr).alias("pos", "element"))
    return exploded.select(
        "path",
        (F.col("pos") + 1).alias("position"),
        V.kind(F.col("element")).alias("element_kind"),
        F.to_json(F.col("element")).alias("element_json"),
    )


def _schedule_docs(landed: DataFrame, suffix: str) -> DataFrame:
    return (parsed(landed).where(F.col("path").startswith(SCHEDULE_ROOT) & F.col("path").endswith(suffix))
            .select("path", "doc", "parts"))


SCHEDULE_TEAM_FIELDS = ("name", "name_normalised", "continent", "fifa_code", "group", "confed")
SCHEDULE_MATCH_FIELDS = ("round", "num", "date", "time", "team1", "team2", "group", "ground")


def schedule_team_records(landed: DataFrame, keep_element: bool = False) -> DataFrame:
    """One row per object element of each schedule teams document (a JSON array)."""
    docs = _schedule_docs(landed, "/teams.json")
    rows = docs.select("path", F.posexplode(elements()).alias("pos", "e")).where(V.is_object(F.col("e")))
    cols = [F.col("path"), (F.col("pos") + 1).cast("int").alias("position")]
    cols += [V.scalar_text(F.col("e"), f).alias(f) for f in SCHEDULE_TEAM_FIELDS]
    if keep_element:
        cols.append(F.col("e").alias("element"))
    return rows.select(*cols)


def _sql_text(f: str, node: str = "e") -> str:
    v = f"json_extract({node}, '$.\"{f}\"')"
    return (f"CASE WHEN json_type({v}) IN ('OBJECT', 'ARRAY') THEN NULL "
            f"ELSE json_extract_string({node}, '$.\"{f}\"') END")


def _sql_scalar_field(f: str) -> str:
    return f'{_sql_text(f)} AS "{f}"'


# The same records in DuckDB SQL over the landed_files table.
SCHEDULE_TEAM_RECORDS_SQL = (
    "WITH docs AS (SELECT path, content::JSON AS doc FROM landed_files "
    "WHERE starts_with(path, 'landing/schedule/') AND suffix(path, '/teams.json') "
    "AND coalesce(json_valid(content), false) AND json_type(content::JSON) = 'ARRAY'), "
    "elements AS (SELECT path, i + 1 AS position, json_extract(doc, '$[' || i || ']') AS e "
    "FROM docs, range(CAST(json_array_length(doc) AS BIGINT)) t(i)) "
    "SELECT path, CAST(position AS INTEGER) AS position, "
    + ", ".join(_sql_scalar_field(f) for f in SCHEDULE_TEAM_FIELDS)
    + " FROM elements WHERE json_type(e) = 'OBJECT'")


def schedule_team_errors(landed: DataFrame) -> DataFrame:
    """Schedule teams documents that are not a JSON array, named by path."""
    docs = _schedule_docs(landed, "/teams.json")
    bad = F.try_variant_get(F.col("doc"), "$", "array<variant>").isNull()
    return docs.where(bad).select(
        "path", F.concat(F.lit("not a JSON array: "), F.col("path")).alias("error"))


def report_schedule_team_errors(landed: DataFrame) -> int:
    """Log every schedule teams document that is not a JSON array, by path.

    Returns how many there are. They come to the log one partition at a time.
    """
    count = 0
    for row in schedule_team_errors(landed).orderBy("path").toLocalIterator():
        _log.error("schedule teams document skipped: %s", row["error"])
        count += 1
    return count


def rejected_documents(landed: DataFrame) -> DataFrame:
    """JSON documents that give no records as a whole: path and reason."""
    files = parsed(landed).where(F.lower("path").endswith(".json")).select("path", "doc")
    no_list = (F.col("path").startswith(SCHEDULE_ROOT) & F.col("path").endswith("/teams.json")
               & F.try_variant_get("doc", "$", "array<variant>").isNull())
    reason = F.when(F.col("doc").isNull(), "not one valid JSON value").when(no_list, "not a JSON array")
    return files.select("path", reason.alias("reason")).where("reason is not null")


def schedule_match_records(landed: DataFrame) -> DataFrame:
    """One row per object element of each schedule document's 'matches' array."""
    docs = _schedule_docs(landed, "/matches.json")
    arr = elements("matches")
    rows = (docs.select("path", V.scalar_text(F.col("doc"), "name").alias("name"),
                        F.posexplode(arr).alias("pos", "e"))
            .where(V.is_object(F.col("e"))))
    cols = [F.col("path"), F.col("name"), (F.col("pos") + 1).cast("int").alias("position")]
    for f in SCHEDULE_MATCH_FIELDS:
        value = V.scalar_text(F.col("e"), f)
        cols.append(text.lenient_int(value).alias(f) if f == "num" else value.alias(f))
    return rows.select(*cols)


def _sql_match_field(f: str) -> str:
    value = _sql_text(f)
    if f == "num":
        ws = text.WS_RE2
        s = f"regexp_replace({value}, '^{ws}+|{ws}+$', '', 'g')"
        value = f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"
    return f'{value} AS "{f}"'


# The same records in DuckDB SQL over the landed_files table.
SCHEDULE_MATCH_RECORDS_SQL = (
    "WITH docs AS (SELECT path, content::JSON AS doc FROM landed_files "
    "WHERE starts_with(path, 'landing/schedule/') AND suffix(path, '/matches.json') "
    "AND coalesce(json_valid(content), false) AND json_type(content::JSON) = 'OBJECT' "
    "AND json_type(json_extract(content::JSON, '$.matches')) = 'ARRAY'), "
    "elements AS (SELECT path, " + _sql_text("name", "doc") + " AS name, i + 1 AS position, "
    "json_extract(doc, '$.matches[' || i || ']') AS e "
    "FROM docs, range(CAST(json_array_length(json_extract(doc, '$.matches')) AS BIGINT)) t(i)) "
    "SELECT path, name, CAST(position AS INTEGER) AS position, "
    + ", ".join(_sql_match_field(f) for f in SCHEDULE_MATCH_FIELDS)
    + " FROM elements WHERE json_type(e) = 'OBJECT'")


def file_inventory(landed: DataFrame, root: str = "landing/schedule") -> DataFrame:
    """Relative paths of the .json/.csv files under a root (suffix in any case).

    When the root holds a folder named like its own last segment, that inner
    folder is taken as the root (a dataset unpacked into a folder of the same
    name).
    """
    root = root.rstrip("/")
    inner = f"{root}/{root.split('/')[-1]}"
    has_inner = landed.where(F.col("path").startswith(inner + "/")).exists()
    base = F.when(has_inner, F.lit(inner + "/")).otherwise(F.lit(root + "/"))
    name = F.lower(F.element_at(F.split(F.col("path"), "/"), -1))
    keep = F.col("path").startswith(base) & (name.endswith(".json") | name.endswith(".csv"))
    relative = F.substring(F.col("path"), F.length(base) + 1, F.length(F.col("path")))
    return landed.where(keep).select(relative.alias("relative_path"))
