"""Jobs over the assistant's attempt log: SQL audit, conversation history, prompts.

Each job takes (spark, data_dir, **parameters) and reads agent_attempts (and the
glossary where documents are needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysight.operators import catalog as K
from paysight.operators import conversation as C
from paysight.operators import inference as I
from paysight.operators import prompts as P
from paysight.operators import retrieval as V
from paysight.operators import sql_audit as A
from paysight.operators.log_benchmark import benchmark_items
from paysight.sources.tables import read_table


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_attempts")


def clean_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model SQL with fences, labels, outer white space and trailing semicolons removed."""
    return A.clean_sql_log(_attempts(spark, data_dir))


def audit_sql_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy verdict for every distinct logged SQL text."""
    return A.audit_sql_log(_attempts(spark, data_dir))


def sql_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables each logged SQL text reads, and those outside the allow-list."""
    return A.sql_table_refs(_attempts(spark, data_dir))


def blocked_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-listed function calls in each logged SQL text."""
    return A.blocked_function_calls(_attempts(spark, data_dir))


def effective_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer row limit of each logged query, capped, and the rewritten text."""
    return A.effective_row_limit(_attempts(spark, data_dir))


def retrieval_text(spark: SparkSession, data_dir: str, lookback: int = 2) -> DataFrame:
    """Each turn's retrieval text: the last two history questions and its own."""
    return C.retrieval_text(_attempts(spark, data_dir), lookback)


def turn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turn with the ordered records of its earlier turns, restarting after a reset."""
    return C.turn_history(_attempts(spark, data_dir))


def followup_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up turns with the filter they ask for and the SQL they narrow."""
    return C.followup_tags(_attempts(spark, data_dir))


def turn_outcomes(spark: SparkSession, data_dir: str, max_retries: int = 2) -> DataFrame:
    """Each turn's outcome from its attempts."""
    return C.turn_outcomes(_attempts(spark, data_dir), max_retries)


def assistant_daily_report(spark: SparkSession, data_dir: str, max_retries: int = 2) -> DataFrame:
    """Daily conversations, turns, outcomes, retries and latency of the assistant."""
    return C.daily_report(_attempts(spark, data_dir), max_retries)


def benchmark_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items proposed from the log: questions that stand alone, with gold SQL or expected rejection."""
    return benchmark_items(_attempts(spark, data_dir))


def sql_prompts(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The SQL-generation prompt of every logged attempt, with glossary context."""
    index = V.prepare_index(K.glossary_documents(read_table(spark, data_dir, "glossary")))
    return P.sql_prompts(_attempts(spark, data_dir), index, k)


def model_batch_inference(spark: SparkSession, data_dir: str, dim: int = 384) -> DataFrame:
    """Run a model function over every distinct logged question in Arrow batches; the
    default model is the local hashing embedder (no network)."""
    questions = _attempts(spark, data_dir).select("question").distinct()
    return I.map_model(questions, I.hashing_embedder(dim), "question", T.ArrayType(T.FloatType()), keep=["question"])


# Reference SQL (DuckDB, views named after the tables) for the jobs it can state.

_TURNS_SQL = (
    "WITH a AS (SELECT DISTINCT conv_id, turn, attempt, question, reset_before, candidate_sql FROM agent_attempts), "
    "t AS (SELECT conv_id, turn, arg_max(question, attempt) AS question, arg_max(reset_before, attempt) AS reset_before, "
    "coalesce(arg_max(candidate_sql, attempt), '') AS sql FROM a GROUP BY conv_id, turn), "
    "e AS (SELECT *, sum(reset_before::INT) OVER (PARTITION BY conv_id ORDER BY turn "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch FROM t) "
)

RETRIEVAL_TEXT_SQL = (
    _TURNS_SQL + "SELECT conv_id, turn, array_to_string(list(question) OVER (PARTITION BY conv_id, epoch ORDER BY turn "
    "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), ' ') AS retrieval_text FROM e"
)

FOLLOWUP_TAGS_SQL = (
    _TURNS_SQL + ", f AS (SELECT *, lower(question) AS q, row_number() OVER (PARTITION BY conv_id, epoch ORDER BY turn) AS pos, "
    "lag(sql) OVER (PARTITION BY conv_id, epoch ORDER BY turn) AS previous_sql FROM e), "
    "m AS (SELECT conv_id, turn, previous_sql, CASE "
    "WHEN contains(q, 'upi') THEN 'transaction_type|UPI' WHEN contains(q, 'card') THEN 'transaction_type|CARD' "
    "WHEN contains(q, 'neft') THEN 'transaction_type|NEFT' WHEN contains(q, 'imps') THEN 'transaction_type|IMPS' "
    "WHEN contains(q, 'essential') THEN 'category_group|Essential' "
    "WHEN contains(q, 'discretionary') THEN 'category_group|Discretionary' "
    "WHEN contains(q, 'open') THEN 'status|OPEN' WHEN contains(q, 'resolved') THEN 'status|RESOLVED' "
    "WHEN contains(q, 'rejected') THEN 'status|REJECTED' WHEN contains(q, 'kestrel') THEN 'state_code|KS' END AS hit "
    "FROM f WHERE pos > 1 AND (contains(q, 'now ') OR contains(q, 'only ') OR contains(q, 'just ') OR contains(q, 'restrict'))) "
    "SELECT conv_id, turn, split_part(hit, '|', 1) AS narrow_column, split_part(hit, '|', 2) AS narrow_value, previous_sql "
    "FROM m WHERE hit IS NOT NULL"
)

TURN_OUTCOMES_SQL = (
    "WITH a AS (SELECT DISTINCT conv_id, turn, attempt, failure_reason, validation_error, execution_error, row_count "
    "FROM agent_attempts), "
    "o AS (SELECT *, CASE WHEN failure_reason IS NOT NULL THEN 'hard_failure' WHEN validation_error IS NOT NULL THEN 'rejected' "
    "WHEN execution_error IS NOT NULL THEN CASE WHEN attempt >= 2 THEN 'execution_failure' END ELSE 'success' END AS outcome FROM a), "
    "t AS (SELECT conv_id, turn, min(attempt) FILTER (WHERE outcome IS NOT NULL) AS first FROM o GROUP BY conv_id, turn) "
    "SELECT t.conv_id, t.turn, o.outcome, o.attempt::INTEGER AS retry_count, "
    "coalesce(o.failure_reason, o.execution_error, o.validation_error) AS reason, "
    "CASE WHEN o.outcome = 'success' THEN o.row_count END AS row_count "
    "FROM t LEFT JOIN o ON o.conv_id = t.conv_id AND o.turn = t.turn AND o.attempt = t.first"
)

TURN_HISTORY_SQL = (
    "WITH a AS (SELECT DISTINCT conv_id, turn, attempt, question, reset_before, candidate_sql, validation_error, "
    "execution_error, failure_reason, row_count, explanation FROM agent_attempts), "
    "t AS (SELECT conv_id, turn, arg_max({'question': question, 'sql': coalesce(candidate_sql, ''), "
    "'row_count': CASE WHEN validation_error IS NOT NULL OR execution_error IS NOT NULL OR failure_reason IS NOT NULL "
    "THEN 0 ELSE row_count END, 'explanation': explanation, 'reset_before': reset_before}, attempt) AS r "
    "FROM a GROUP BY conv_id, turn), "
    "e AS (SELECT conv_id, turn, r, sum(r.reset_before::INT) OVER (PARTITION BY conv_id ORDER BY turn "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch FROM t), "
    "h AS (SELECT conv_id, turn, coalesce(list(r) OVER (PARTITION BY conv_id, epoch ORDER BY turn "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS h FROM e) "
    "SELECT conv_id, turn, list_transform(h, lambda x: x.question) AS prior_questions, "
    "list_transform(h, lambda x: x.sql) AS prior_sql, list_transform(h, lambda x: x.row_count) AS prior_row_counts, "
    "list_transform(h, lambda x: x.explanation) AS prior_explanations FROM h"
)

# White space as in the cleaning (Unicode White_Space), written for RE2.
_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '{_WS}+$', ''), '^{_WS}+', '')"


CLEAN_SQL_TEXT_SQL = (
    "WITH s AS (SELECT DISTINCT candidate_sql FROM agent_attempts WHERE candidate_sql IS NOT NULL), "
    f"a AS (SELECT candidate_sql, {_trim_sql('candidate_sql')} AS x FROM s), "
    f"b AS (SELECT candidate_sql, {_trim_sql('x')} AS x FROM "
    "(SELECT candidate_sql, regexp_replace(x, '(?i)^```(sql)?', '') AS x FROM a)), "
    f"c AS (SELECT candidate_sql, {_trim_sql('x')} AS x FROM (SELECT candidate_sql, regexp_replace(x, '```$', '') AS x FROM b)), "
    f"d AS (SELECT candidate_sql, {_trim_sql('x')} AS x FROM "
    f"(SELECT candidate_sql, regexp_replace(x, '(?i)^(sql|query){_WS}*:', '') AS x FROM c)) "
    f"SELECT candidate_sql, regexp_replace(x, '[;\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+$', '') AS cleaned_sql FROM d"
)

_MASKED_SQL = (
    "WITH s AS (SELECT candidate_sql, x FROM (" + CLEAN_SQL_TEXT_SQL.replace("cleaned_sql FROM d", "x FROM d") + ")), "
    "m AS (SELECT candidate_sql, regexp_replace(x, '''(?:[^'']|'''')*''|''(?:[^'']|'''')*$|--[^\\n]*|/\\*(?s:.)*?\\*/|/\\*(?s:.)*$', "
    "' ', 'g') AS masked FROM s) "
)

BLOCKED_FUNCTION_CALLS_SQL = (
    _MASKED_SQL + "SELECT candidate_sql, list_sort(list_distinct(list_filter(list_transform(regexp_extract_all(masked, "
    "'(?:[A-Za-z_][A-Za-z0-9_$]*\\s*\\.\\s*)*([A-Za-z_][A-Za-z0-9_$]*)\\s*\\(', 1), lambda f: lower(f)), lambda f: f IN ("
    + ", ".join(f"'{b}'" for b in A.BLOCKED_FUNCTIONS)
    + ")))) AS blocked FROM m"
)

# Table references and the audit verdict in DuckDB. RE2 has no look-around, so every
# keyword or bracket that ends a FROM list gets a \x01 marker in front of it, and a
# FROM list (or an ON segment) is the text up to the next marker.
_IDENT = '"?[A-Za-z_][A-Za-z0-9_$]*"?'
_CHAIN = _IDENT + "(?:\\s*\\.\\s*" + _IDENT + ")*"
_ENDS = (
    "where|group|order|limit|having|join|inner|left|right|full|cross|natural|on|using|union|intersect|except|window|"
    "offset|fetch|for|returning|values|lateral"
)


def _name_list(expr: str) -> str:
    return f"list_transform({expr}, lambda n: lower(regexp_replace(n, '[\\s\"]', '', 'g')))"


_REFS_SQL = (
    _MASKED_SQL
    + ", e AS (SELECT candidate_sql, x AS cleaned_sql, masked, regexp_replace(masked, "
    "'(?i)\\bextract\\s*\\(\\s*([A-Za-z_]+)\\s+from\\b', 'extract(\\1 , ', 'g') AS t FROM m JOIN s USING (candidate_sql)), "
    f"k AS (SELECT *, regexp_replace(regexp_replace(t, '(?i)\\b({_ENDS})\\b', chr(1) || '\\1', 'g'), '([();])', "
    "chr(1) || '\\1', 'g') AS km FROM e), "
    "r AS (SELECT candidate_sql, cleaned_sql, masked, "
    + _name_list(
        f"regexp_extract_all(t, '(?i)\\bjoin\\s+({_CHAIN})', 1) || flatten(list_transform("
        "regexp_extract_all(km, '(?i)\\bfrom\\s+([^\\x01]*)', 1), lambda seg: list_transform(string_split(seg, ','), "
        f"lambda it: regexp_extract(it, '^\\s*({_CHAIN})', 1)))) || flatten(list_transform("
        "regexp_extract_all(km, '(?i)\\bon\\s+([^\\x01]*)', 1), lambda seg: list_transform("
        f"list_slice(string_split(seg, ','), 2, 1000000), lambda it: regexp_extract(it, '^\\s*({_CHAIN})', 1))))"
    )
    + " AS refs, "
    + _name_list(f"regexp_extract_all(masked, '(?i)({_IDENT})\\s+as\\s*\\(', 1)")
    + " AS withs FROM k), "
    "q AS (SELECT candidate_sql, cleaned_sql, masked, list_sort(list_distinct(list_filter(refs, lambda n: n <> '' "
    "AND NOT list_contains(withs, n)))) AS tables FROM r), "
    "o AS (SELECT *, list_filter(tables, lambda n: n NOT IN ("
    + ", ".join(f"'{t}'" for t in A.ALLOWED_TABLES)
    + ")) AS offenders FROM q) "
)

SQL_TABLE_REFS_SQL = _REFS_SQL + "SELECT candidate_sql, tables, offenders FROM o"

_TRIM_MASKED = _trim_sql("masked")

AUDIT_SQL_LOG_SQL = (
    _REFS_SQL
    + ", v AS (SELECT *, CASE "
    f"WHEN {_TRIM_MASKED} = '' THEN 'empty' "
    f"WHEN len(list_filter(string_split(masked, ';'), lambda p: {_trim_sql('p')} <> '')) > 1 THEN 'multiple_statements' "
    "WHEN lower(regexp_extract(masked, '^[\\s(]*([A-Za-z]+)', 1)) NOT IN ('select', 'with') THEN 'not_select' "
    "WHEN lower(regexp_extract(masked, '^[\\s(]*([A-Za-z]+)', 1)) = 'with' "
    "AND regexp_matches(masked, '(?i)[()]\\s*(insert|update|delete|merge)\\b') THEN 'not_select' "
    "WHEN regexp_matches(regexp_replace(masked, '(?i)\\bfrom\\b', chr(2), 'g'), '(?is)\\bselect\\b[^\\x02]*\\binto\\b') "
    "THEN 'select_into' "
    "WHEN len(offenders) > 0 THEN 'table_not_allowed' "
    "WHEN len(list_filter(list_transform(regexp_extract_all(masked, "
    "'(?:[A-Za-z_][A-Za-z0-9_$]*\\s*\\.\\s*)*([A-Za-z_][A-Za-z0-9_$]*)\\s*\\(', 1), lambda f: lower(f)), lambda f: f IN ("
    + ", ".join(f"'{b}'" for b in A.BLOCKED_FUNCTIONS)
    + "))) > 0 THEN 'blocked_function' END AS reason, "
    "CASE WHEN regexp_matches(masked, '(?i)\\blimit\\s+([^\\s()]+)(?:\\s+offset\\s+[^\\s()]+)?\\s*$') THEN "
    "regexp_extract(masked, '(?i)\\blimit\\s+([^\\s()]+)(?:\\s+offset\\s+[^\\s()]+)?\\s*$', 1) END AS arg FROM o) "
    "SELECT candidate_sql, reason IS NULL AS is_valid, reason, cleaned_sql, CASE WHEN reason IS NULL THEN CASE "
    "WHEN regexp_full_match(arg, '[0-9]+') AND (TRY_CAST(arg AS BIGINT) IS NULL OR TRY_CAST(arg AS BIGINT) > 1000) THEN 1000 "
    "WHEN regexp_full_match(arg, '[0-9]+') THEN TRY_CAST(arg AS BIGINT) ELSE 200 END END::INTEGER AS effective_limit FROM v"
)

STREAM_SQL_AUDIT_SQL = (
    "WITH v AS (" + AUDIT_SQL_LOG_SQL + ") SELECT DISTINCT a.conv_id, a.turn, a.attempt, v.is_valid, v.reason, "
    "v.effective_limit FROM agent_attempts a JOIN v ON v.candidate_sql = a.candidate_sql"
)

_OUTER_LIMIT_RE = "(?i)\\blimit\\s+([^\\s()]+)(?:\\s+offset\\s+[^\\s()]+)?\\s*$"
_LIMIT_CLAUSE_RE = "(?i)\\blimit\\s+[^\\s()]+((?:\\s+offset\\s+[^\\s()]+)?(?:\\s*(?:--[^\\n]*|/\\*[\\s\\S]*?\\*/))*\\s*)$"

EFFECTIVE_ROW_LIMIT_SQL = (
    _MASKED_SQL
    + ", a AS (SELECT m.candidate_sql, s.x AS cleaned, m.masked, CASE WHEN regexp_matches(m.masked, '"
    + _OUTER_LIMIT_RE
    + "') THEN regexp_extract(m.masked, '"
    + _OUTER_LIMIT_RE
    + "', 1) END AS arg FROM m JOIN s USING (candidate_sql)), "
    "b AS (SELECT *, CASE WHEN regexp_full_match(arg, '[0-9]+') THEN TRY_CAST(arg AS BIGINT) END AS declared_limit FROM a), "
    "c AS (SELECT *, CASE WHEN regexp_full_match(arg, '[0-9]+') AND (declared_limit IS NULL OR declared_limit > 1000) THEN 1000 "
    "WHEN declared_limit IS NULL THEN 200 ELSE declared_limit END::INTEGER AS effective_limit FROM b) "
    "SELECT candidate_sql, declared_limit, effective_limit, CASE WHEN arg IS NOT NULL AND regexp_matches(cleaned, '"
    + _LIMIT_CLAUSE_RE
    + "') THEN regexp_replace(cleaned, '"
    + _LIMIT_CLAUSE_RE
    + "', 'LIMIT ' || effective_limit::VARCHAR || '\\1') ELSE cleaned || chr(10) || 'LIMIT ' || effective_limit::VARCHAR END "
    "AS limited_sql FROM c"
)

ASSISTANT_DAILY_REPORT_SQL = (
    "WITH a AS (SELECT DISTINCT conv_id, turn, attempt, attempt_ts, failure_reason, validation_error, execution_error, latency_ms "
    "FROM agent_attempts), o AS (SELECT *, CASE WHEN failure_reason IS NOT NULL THEN 'hard' WHEN validation_error IS NOT NULL "
    "THEN 'rejected' WHEN execution_error IS NULL THEN 'success' WHEN attempt >= 2 THEN 'failed' END AS outcome FROM a), "
    "t AS (SELECT conv_id, turn, min(attempt_ts)::DATE AS day, sum(latency_ms) AS latency, min(attempt) FILTER (WHERE outcome IS NOT NULL) "
    "AS retries, arg_min(outcome, attempt) FILTER (WHERE outcome IS NOT NULL) AS outcome FROM o GROUP BY conv_id, turn) "
    "SELECT day, count(DISTINCT conv_id) AS conversations, count(*) AS turns, count(*) FILTER (WHERE outcome = 'success') AS succeeded, "
    "count(*) FILTER (WHERE outcome = 'rejected') AS rejected, count(*) FILTER (WHERE outcome = 'hard') AS hard_failures, "
    "count(*) FILTER (WHERE outcome = 'failed') AS execution_failures, count(*) FILTER (WHERE retries > 0) AS retried, "
    "((20000 * count(*) FILTER (WHERE outcome = 'success') + count(*)) // (2 * count(*))) / 100.0 AS success_rate_pct, "
    "list_sort(list(latency) FILTER (WHERE latency IS NOT NULL))[1 + floor(0.95 * (count(latency) - 1))::BIGINT] AS p95_latency_ms "
    "FROM t GROUP BY day"
)

BENCHMARK_FROM_LOG_SQL = (
    f"WITH h AS ({TURN_HISTORY_SQL}), o AS ({TURN_OUTCOMES_SQL}), c AS ({CLEAN_SQL_TEXT_SQL}), r AS ({SQL_TABLE_REFS_SQL}), "
    "a AS (SELECT DISTINCT conv_id, turn, attempt, question, candidate_sql FROM agent_attempts), "
    "t AS (SELECT a.question, o.outcome, c.cleaned_sql, c.candidate_sql FROM h JOIN o ON o.conv_id = h.conv_id AND o.turn = h.turn "
    "JOIN a ON a.conv_id = h.conv_id AND a.turn = h.turn AND a.attempt = o.retry_count JOIN c ON c.candidate_sql = a.candidate_sql "
    "WHERE len(h.prior_questions) = 0 AND o.outcome IN ('success', 'rejected')), "
    "g AS (SELECT question, count(*) AS turns, CASE WHEN bool_and(outcome = 'rejected') THEN true WHEN bool_and(outcome = 'success') THEN false END "
    "AS expected_reject, count(DISTINCT cleaned_sql) FILTER (WHERE outcome = 'success') AS sql_variants, min(cleaned_sql) AS cleaned_sql, "
    "min(candidate_sql) AS candidate_sql FROM t GROUP BY question), "
    "s AS (SELECT *, NOT expected_reject AND sql_variants = 1 AS has_gold FROM g) "
    "SELECT question, turns, expected_reject, sql_variants, CASE WHEN has_gold THEN s.cleaned_sql END AS gold_sql, "
    "CASE WHEN has_gold THEN list_sort(r.tables) ELSE [] END AS expected_titles FROM s LEFT JOIN r ON r.candidate_sql = s.candidate_sql"
)
