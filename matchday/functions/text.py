"""Column expressions that cleanse text, numbers and codes.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday import settings

# White space stripped from both ends: ASCII and Unicode spaces, tabs,
# line and paragraph separators, and the file/group/record/unit separators.
_WS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
       "\u2028\u2029\u202f\u205f\u3000")
# The same white space as an RE2 class, for the DuckDB reference SQL.
WS_RE2 = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\pZ]"

_INT_TEXT = r"^[+-]?[0-9]+$"
_YEAR = r"(19|20)[0-9]{2}"


# Helpers accept a Column or a column name. Given a name, they build the
# expression as one SQL string, which costs the driver a single call into the
# JVM instead of one per expression node; both forms compute the same value.


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_sql(expr: str) -> str:
    return f"trim(BOTH '{_WS}' FROM CAST({expr} AS STRING))"


def _sentinel_sql(expr: str, sentinels: tuple[str, ...]) -> str:
    s = strip_sql(expr)
    words = ", ".join(f"'{w}'" for w in sentinels)
    return f"CASE WHEN {s} = '' OR lower({s}) IN ({words}) THEN NULL ELSE {s} END"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    if isinstance(c, str):
        return F.expr(strip_sql(quoted(c)))
    return F.trim(c.cast("string"), F.lit(_WS))


def null_if_sentinel(c: Column, sentinels: tuple[str, ...]) -> Column:
    """Null when the text is empty or one of the sentinels, ignoring case."""
    return F.when((c != "") & ~F.lower(c).isin(*sentinels), c)


def clean_text(c: Column | str) -> Column:
    """Strip; blank, none, nan or null in any case become null."""
    if isinstance(c, str):
        return F.expr(_sentinel_sql(quoted(c), ("none", "nan", "null")))
    return null_if_sentinel(strip(c), ("none", "nan", "null"))


def clean_ref(c: Column | str) -> Column:
    """Envelope cleaning of references: strip; blank or nan become null."""
    if isinstance(c, str):
        return F.expr(_sentinel_sql(quoted(c), ("nan",)))
    return null_if_sentinel(strip(c), ("nan",))


def lenient_int(c: Column | str) -> Column:
    """Integer from text that is an optional sign and ASCII digits, else null."""
    if isinstance(c, str):
        s = strip_sql(quoted(c))
        return F.expr(f"CASE WHEN {s} RLIKE r'{_INT_TEXT}' THEN TRY_CAST({s} AS INT) END")
    s = strip(c)
    return F.when(s.rlike(_INT_TEXT), s.try_cast("int"))


def namespaced(prefix: str, c: Column) -> Column:
    """Prefix a cleaned id; a null id stays null (never the bare prefix)."""
    return F.concat(F.lit(prefix), c)


def canonical_status(*candidates: Column | str) -> Column:
    """First recognised candidate mapped to its canonical status, else UNKNOWN."""
    if all(isinstance(c, str) for c in candidates):
        parts = []
        for cand in candidates:
            word = f"upper({strip_sql(quoted(cand))})"
            whens = " ".join(f"WHEN {word} IN ({', '.join(repr(w) for w in words)}) THEN '{canonical}'"
                             for canonical, words in settings.STATUS_WORDS.items())
            parts.append(f"CASE {whens} END")
        return F.expr(f"coalesce({', '.join(parts)}, 'UNKNOWN')")
    mapped = []
    for cand in candidates:
        word = F.upper(strip(cand))
        expr = None
        for canonical, words in settings.STATUS_WORDS.items():
            expr = (F.when(word.isin(*words), F.lit(canonical)) if expr is None
                    else expr.when(word.isin(*words), F.lit(canonical)))
        mapped.append(expr)
    return F.coalesce(*mapped, F.lit("UNKNOWN"))


def extract_year(*candidates: Column | str) -> Column:
    """First 19dd/20dd run, leftmost, in the first candidate that has one."""
    years = []
    for cand in candidates:
        found = F.regexp_extract(col_of(cand), _YEAR, 0)
        years.append(F.when(found != "", found.cast("int")))
    return F.coalesce(*years)


def split_round(round_label: Column) -> tuple[Column, Column]:
    """(group_id, stage) of a provider round label such as 'Group A - 1'."""
    is_group = F.lower(round_label).contains("group")
    head = F.substring_index(round_label, "-", 1)
    group = strip(F.replace(head, F.lit("Group"), F.lit("")))
    group_id = F.when(is_group, F.when(group != "", group))
    stage = F.when(is_group, F.lit("GROUP_STAGE")).otherwise(
        F.replace(F.upper(round_label), F.lit(" "), F.lit("_"))
    )
    return group_id, stage


def match_winner(home_score: Column, away_score: Column, home: Column, away: Column) -> Column:
    """The higher-scoring side; null on a draw or a missing score."""
    return (F.when(home_score > away_score, home)
            .when(away_score > home_score, away))


# A decimal number, with an exponent or without.
DECIMAL_TEXT = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
# An integer of any length, also with a fraction of zeros: its minus sign and its digits.
WHOLE_TEXT = r"^(?:[+]|(-))?0*([0-9]+)(?:[.]0*)?$"


def canonical_int_like(c: Column | str) -> Column:
    """'2006.0', ' 2006 ' and 2006 all become '2006'; other text is stripped."""
    s = strip(col_of(c).cast("string"))
    # Casts alone would also read 2D or 1F as numbers.
    d = F.when(s.rlike(f"^{DECIMAL_TEXT}$"), s.try_cast("double"))
    # Long numbers would lose digits as doubles, so they stay text.
    digits = F.regexp_replace(s, WHOLE_TEXT, "$1$2")
    whole = F.when(s.rlike(WHOLE_TEXT), F.when(digits == "-0", "0").otherwise(digits))
    scaled = F.when(((d % 1) == 0) & (s.rlike("[eE]") | (d == 0)), s.try_cast("decimal(38,0)").cast("string"))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(whole, scaled, s)
    )


def meaningful_group(group_id: Column) -> Column:
    """True when a group id names a real group (not blank, none, n/a ...)."""
    return ~F.lower(strip(group_id)).isin(*settings.MEANINGLESS_GROUP_IDS)


def is_finished_status(status: Column, stripped: bool = True) -> Column:
    s = strip(status) if stripped else status
    return F.upper(s).isin(*settings.FINISHED_EQUIVALENT)


def source_priority(source_name: Column) -> Column:
    expr = None
    for name, rank in settings.SOURCE_PRIORITY.items():
        expr = (F.when(source_name == name, F.lit(rank)) if expr is None
                else expr.when(source_name == name, F.lit(rank)))
    return expr.otherwise(F.lit(settings.UNKNOWN_SOURCE_PRIORITY))


def descending_text(c: Column) -> Column:
    """A sort key whose ascending order is the descending byte order of c.

    Each UTF-8 byte is written as hex with every digit complemented, and a
    terminator above all hex digits is appended so that a longer string
    sorts before its own prefix. Lets min-style aggregates pick the latest
    text without a window over the whole group.
    """
    inverted = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(inverted, F.lit("G"))


def latest_first(c: Column) -> Column:
    """Ascending key: latest text first, nulls last."""
    return F.struct(c.isNull().alias("missing"), descending_text(c).alias("desc"))


def nulls_last(c: Column) -> Column:
    """Ascending key: smallest first, nulls last."""
    return F.struct(c.isNull().alias("missing"), c.alias("value"))


def payload_json(fields: dict[str, Column]) -> Column:
    """JSON object with sorted keys that keeps null fields."""
    parts = [fields[k].alias(k) for k in sorted(fields)]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
