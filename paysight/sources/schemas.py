"""Declared schemas and keys of the payments tables and the assistant's log tables.

Parquet enforces nothing, so the schema, the primary/unique/foreign keys and the
length limits live here and every reader and checker takes them from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_DBL = T.DoubleType()
_MONEY = T.DecimalType(12, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable)


# The eight payments tables, parents before children. Only payments.card_id and
# disputes.resolved_date are declared nullable.
PAYMENTS_SCHEMAS: dict[str, T.StructType] = {
    "states": T.StructType([_f("state_code", _S), _f("state_name", _S), _f("region", _S)]),
    "banks": T.StructType(
        [_f("bank_id", _L), _f("bank_name", _S), _f("bank_code", _S), _f("bank_type", _S)]
    ),
    "merchant_categories": T.StructType(
        [_f("category_id", _L), _f("category_name", _S), _f("category_group", _S)]
    ),
    "users": T.StructType(
        [
            _f("user_id", _L),
            _f("full_name", _S),
            _f("email", _S),
            _f("phone", _S),
            _f("state_code", _S),
            _f("signup_date", _D),
            _f("user_segment", _S),
            _f("is_active", _B),
        ]
    ),
    "merchants": T.StructType(
        [
            _f("merchant_id", _L),
            _f("merchant_name", _S),
            _f("category_id", _L),
            _f("state_code", _S),
            _f("settlement_bank_id", _L),
            _f("onboarded_date", _D),
            _f("is_active", _B),
        ]
    ),
    "cards": T.StructType(
        [
            _f("card_id", _L),
            _f("user_id", _L),
            _f("bank_id", _L),
            _f("card_type", _S),
            _f("card_network", _S),
            _f("issued_date", _D),
            _f("is_active", _B),
        ]
    ),
    "payments": T.StructType(
        [
            _f("transaction_id", _L),
            _f("user_id", _L),
            _f("card_id", _L, True),
            _f("merchant_id", _L),
            _f("state_code", _S),
            _f("amount", _MONEY),
            _f("currency", _S),
            _f("transaction_type", _S),
            _f("status", _S),
            _f("transaction_ts", _TS),
        ]
    ),
    "disputes": T.StructType(
        [
            _f("dispute_id", _L),
            _f("transaction_id", _L),
            _f("reason", _S),
            _f("status", _S),
            _f("opened_date", _D),
            _f("resolved_date", _D, True),
        ]
    ),
}

PAYMENTS_TABLES: tuple[str, ...] = tuple(PAYMENTS_SCHEMAS)

# Unique keys other than the primary key (the first column of every table).
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (("banks", "bank_code"), ("users", "email"))

# The eleven foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("users", "state_code", "states", "state_code"),
    ("merchants", "state_code", "states", "state_code"),
    ("payments", "state_code", "states", "state_code"),
    ("merchants", "category_id", "merchant_categories", "category_id"),
    ("merchants", "settlement_bank_id", "banks", "bank_id"),
    ("cards", "bank_id", "banks", "bank_id"),
    ("cards", "user_id", "users", "user_id"),
    ("payments", "user_id", "users", "user_id"),
    ("payments", "card_id", "cards", "card_id"),
    ("payments", "merchant_id", "merchants", "merchant_id"),
    ("disputes", "transaction_id", "payments", "transaction_id"),
)

# Maximum string lengths, in characters, by column name; a bare name applies in
# every table. Status differs by table, so it is qualified.
LENGTH_LIMITS: dict[str, int] = {
    "state_code": 2,
    "state_name": 50,
    "region": 20,
    "bank_name": 100,
    "bank_code": 10,
    "bank_type": 20,
    "category_name": 50,
    "category_group": 30,
    "full_name": 100,
    "email": 120,
    "phone": 15,
    "user_segment": 20,
    "merchant_name": 120,
    "card_type": 10,
    "card_network": 15,
    "currency": 3,
    "transaction_type": 10,
    "payments.status": 10,
    "reason": 50,
    "disputes.status": 15,
}

# Lookup tables of fixed size: they never grow with the data, so joins to them
# may be broadcast. The bound is checked against the data before a broadcast.
FIXED_TABLE_MAX_ROWS: dict[str, int] = {
    "states": 64,
    "banks": 64,
    "merchant_categories": 64,
    "glossary": 256,
}

OTHER_SCHEMAS: dict[str, T.StructType] = {
    "glossary": T.StructType(
        [_f("term", _S), _f("definition", _S), _f("related_tables", T.ArrayType(_S, True))]
    ),
    "agent_attempts": T.StructType(
        [
            _f("conv_id", _L),
            _f("turn", _L),
            _f("attempt", _I),
            _f("attempt_ts", _TS),
            _f("question", _S),
            _f("reset_before", _B),
            _f("candidate_sql", _S, True),
            _f("validation_error", _S, True),
            _f("execution_error", _S, True),
            _f("failure_reason", _S, True),
            _f("row_count", _L, True),
            _f("explanation", _S, True),
            _f("latency_ms", _DBL, True),
        ]
    ),
    "eval_results": T.StructType(
        [
            _f("label", _S),
            _f("item_id", _S),
            _f("category", _S),
            _f("question", _S),
            _f("expected_reject", _B),
            _f("expected_titles", T.ArrayType(_S, True)),
            _f("depends_on", _S, True),
            _f("agent_rejected", _B, True),
            _f("infra_error", _B),
            _f("agent_sql", _S, True),
            _f("retrieved_titles", T.ArrayType(_S, True), True),
            _f("latency_ms", _DBL, True),
            _f("retry_count", _I, True),
            _f("error", _S, True),
            _f("provider", _S),
            _f("model", _S),
            _f("input_tokens", _L),
            _f("output_tokens", _L),
        ]
    ),
    "result_cells": T.StructType(
        [
            _f("label", _S),
            _f("item_id", _S),
            _f("side", _S),
            _f("row_no", _I),
            _f("col_pos", _I),
            _f("col_name", _S),
            _f("kind", _S),
            _f("value", _S, True),
        ]
    ),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**PAYMENTS_SCHEMAS, **OTHER_SCHEMAS}


def primary_key(table: str) -> str:
    """The primary key column: the first column of the declared schema."""
    return PAYMENTS_SCHEMAS[table].fields[0].name


def length_limit(table: str, column: str) -> int | None:
    """The declared maximum length of table.column, or None when unbounded."""
    return LENGTH_LIMITS.get(f"{table}.{column}", LENGTH_LIMITS.get(column))
