"""Catalog jobs: column profiles, key edges, samples and the documents built from them.

Each job takes (spark, data_dir, **parameters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import catalog as K
from paysight.sources.schemas import PAYMENTS_TABLES
from paysight.sources.tables import read_table, table_path


def payments_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in PAYMENTS_TABLES}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column of the eight payments tables with its type, flags and table row count."""
    return K.profile_columns(spark, {name: spark.read.parquet(table_path(data_dir, name)) for name in PAYMENTS_TABLES})


def key_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing foreign keys and the inverse referenced-by edges of the payments schema."""
    return K.key_edges(spark)


def sample_rows(spark: SparkSession, data_dir: str, table: str = "payments", n: int = 3, seed: int = 42) -> DataFrame:
    """A small repeatable sample of one payments table."""
    return K.sample_rows(read_table(spark, data_dir, table), n, seed)


def table_documents(spark: SparkSession, data_dir: str, n_samples: int = 3, seed: int = 42) -> DataFrame:
    """One retrieval document per payments table."""
    return K.table_documents(spark, payments_tables(spark, data_dir), n_samples, seed)


def glossary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retrieval document per glossary entry."""
    return K.glossary_documents(read_table(spark, data_dir, "glossary"))


# Reference SQL (DuckDB, views named after the tables).
GLOSSARY_DOCUMENTS_SQL = (
    "SELECT 'glossary' AS doc_type, term AS title, 'TERM: ' || term || chr(10) || chr(10) || 'DEFINITION: ' || definition "
    "|| chr(10) || chr(10) || 'RELATED TABLES: ' || array_to_string(coalesce(related_tables, []::VARCHAR[]), ', ') AS content "
    "FROM glossary"
)

KEY_EDGES_SQL = (
    "WITH fk(child, child_col, parent, parent_col) AS (VALUES "
    "('users', 'state_code', 'states', 'state_code'), ('merchants', 'state_code', 'states', 'state_code'), "
    "('payments', 'state_code', 'states', 'state_code'), ('merchants', 'category_id', 'merchant_categories', 'category_id'), "
    "('merchants', 'settlement_bank_id', 'banks', 'bank_id'), ('cards', 'bank_id', 'banks', 'bank_id'), "
    "('cards', 'user_id', 'users', 'user_id'), ('payments', 'user_id', 'users', 'user_id'), "
    "('payments', 'card_id', 'cards', 'card_id'), ('payments', 'merchant_id', 'merchants', 'merchant_id'), "
    "('disputes', 'transaction_id', 'payments', 'transaction_id')) "
    "SELECT * FROM (SELECT child AS table_name, 'references' AS direction, child_col AS column_name, parent AS other_table, "
    "parent_col AS other_column FROM fk UNION ALL SELECT parent, 'referenced_by', parent_col, child, child_col FROM fk) "
    "ORDER BY table_name, direction, column_name, other_table, other_column"
)

# Column positions and types from DuckDB's catalog of the table views, with the declared
# nullability (only payments.card_id and disputes.resolved_date may be null).
PROFILE_COLUMNS_SQL = (
    "WITH c AS (SELECT table_name, column_name, column_index AS ordinal, data_type FROM duckdb_columns() "
    "WHERE table_name IN ("
    + ", ".join(f"'{t}'" for t in PAYMENTS_TABLES)
    + ")), n AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in PAYMENTS_TABLES)
    + ") SELECT c.table_name, c.column_name, c.ordinal::INTEGER AS ordinal, CASE c.data_type WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type, "
    "(c.table_name, c.column_name) IN (('payments', 'card_id'), ('disputes', 'resolved_date')) AS nullable, "
    "c.ordinal = 1 AS is_primary_key, n.row_count FROM c JOIN n ON n.table_name = c.table_name "
    "ORDER BY c.table_name, c.ordinal"
)
