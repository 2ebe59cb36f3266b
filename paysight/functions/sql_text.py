"""Lexical column expressions over SQL text.

These clean raw model output and mask string literals and comments so that the
audit sees only the statement's structure. They are regular expressions evaluated
in the JVM per row; nothing parses or executes the SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java regex sees it, Unicode-aware.
_WS = r"(?U)\s"

# One pass, left to right: a quoted name (kept), then what is masked: a literal, a line or a
# block comment, each possibly without its end. Possessive, so that long texts need no stack.
_LITERAL_OR_COMMENT = r"(\"[^\"]*+\")|'[^']*+(?:'|\z)|--[^\n]*+|/\*[\s\S]*?(?:\*/|\z)"

IDENT = r'"?[A-Za-z_][A-Za-z0-9_$]*"?'
IDENT_CHAIN = IDENT + r"(?:\s*\.\s*" + IDENT + r")*"

# Keywords after which a comma no longer continues a FROM list.
_FROM_LIST_END = ("where", "group", "order", "limit", "having", "union", "intersect", "except", "window", "offset", "fetch", "for", "returning", "values", "set")
_WRITES = ("insert", "update", "delete", "merge")


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, _WS + r"+\z", ""), r"\A" + _WS + "+", "")


def clean_sql(c: Column) -> Column:
    """Strip an opening fence (and the letters sql right after it), a closing fence, a leading
    SQL:/Query: label, surrounding white space and trailing semicolons."""
    s = trim_ws(c)
    s = trim_ws(F.regexp_replace(s, r"(?i)\A```(?:sql)?", ""))
    s = trim_ws(F.regexp_replace(s, r"```\z", ""))
    s = trim_ws(F.regexp_replace(s, r"(?i)\A(?:sql|query)(?U:\s)*:", ""))
    return F.regexp_replace(s, r"(?U)[;\s]+\z", "")


def mask_sql(c: Column) -> Column:
    """Replace every string literal and comment with one space; keyword and name
    positions, parentheses and semicolons outside them are kept."""
    return F.regexp_replace(c, _LITERAL_OR_COMMENT, "$1 ")


def _chain_to_name(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r'[\s"]', ""))


def statement_facts(masked: Column) -> Column:
    """What one pass over the tokens of a masked statement tells, as a struct:

    tables: names after FROM or JOIN and further names of a FROM list; with_names: names that
    a WITH list defines; selects_into: INTO stands between a SELECT and its own FROM;
    writes_in_with: a WITH list holds or leads to a write; limits: for the last LIMIT outside
    all parentheses, the tokens after it, else null.

    One letter for each open parenthesis says where the text inside it stands: t a table is
    due, l in a FROM list, s in a SELECT's columns, w in a WITH list, x inside EXTRACT, n elsewhere.
    """
    tokens = F.regexp_extract_all(masked, F.lit(IDENT_CHAIN + r"|[^\s\w]|\w+"), 0)
    none = F.array().cast("array<string>")
    start = F.struct(
        F.lit("n").alias("at"), F.lit("").alias("last"), none.alias("tables"), none.alias("with_names"),
        F.lit(False).alias("selects_into"), F.lit(False).alias("writes_in_with"), F.lit(None).cast("array<string>").alias("limits"),
    )

    def step(s: Column, token: Column) -> Column:
        word, at, outer = F.lower(token), F.substring(s["at"], 1, 1), F.substring(s["at"], 2, 1 << 30)
        is_name = token.rlike(r'^["A-Za-z_]')
        in_extract = at == "x"
        table = (at == "t") & is_name & ~word.isin("lateral", "only", "select", "with")
        defined = (at == "w") & is_name & s["last"].isin("with", "recursive", ",") & (word != "recursive")
        then = (
            F.when((word == "from") & ~in_extract, "t")
            .when((word == "join") & ~in_extract, "t")
            .when(word == "select", "s")
            .when(word == "with", F.when(at.isin("t", "l"), at).otherwise("w"))
            .when(table, "l")
            .when((word == ",") & (at == "l"), "t")
            .when(word.isin(*_FROM_LIST_END), "n")
            .otherwise(at)
        )
        inside = F.when(s["last"] == "extract", "x").otherwise("n")
        # An opened subquery was the table that was due.
        place = (
            F.when(token == "(", F.concat(inside, F.when(at == "t", "l").otherwise(at), outer))
            .when(token == ")", F.when(outer == "", "n").otherwise(outer))
            .otherwise(F.concat(then, outer))
        )
        writes = word.isin(*_WRITES) & ((at == "w") | ((s["last"] == "(") & (F.substring(outer, 1, 1) == "w")))
        add = lambda names, when: F.when(when, F.concat(names, F.array(_chain_to_name(token)))).otherwise(names)
        limits = F.when((word == "limit") & (outer == ""), none).otherwise(F.concat(s["limits"], F.array(word)))
        return F.struct(
            place.alias("at"), word.alias("last"), add(s["tables"], table).alias("tables"), add(s["with_names"], defined).alias("with_names"),
            (s["selects_into"] | ((word == "into") & (at == "s"))).alias("selects_into"),
            (s["writes_in_with"] | writes).alias("writes_in_with"), limits.alias("limits"),
        )

    return F.aggregate(tokens, start, step)


def called_functions(masked: Column) -> Column:
    """Lower-cased names of called functions: an identifier, optionally dotted, then '('."""
    found = F.regexp_extract_all(
        masked, F.lit(r"(?:[A-Za-z_][A-Za-z0-9_$]*\s*\.\s*)*([A-Za-z_][A-Za-z0-9_$]*)\s*\("), 1
    )
    return F.transform(found, F.lower)


def first_keyword(masked: Column) -> Column:
    return F.lower(F.regexp_extract(masked, r"^[\s(;]*([A-Za-z]+)", 1))
