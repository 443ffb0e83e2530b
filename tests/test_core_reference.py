"""Summary, documents and their building blocks against DuckDB reference SQL
over the sf0.01 feed tables."""

from __future__ import annotations

import pytest

from ledgerkit.plans import core
from ledgerkit.schemas import DOCUMENT, SUMMARY, same_shape

from .conftest import assert_same_rows

CASES = [
    ("customer_account_summary", core.customer_account_summary, core.CUSTOMER_ACCOUNT_SUMMARY_SQL),
    ("customer_documents", core.customer_documents, core.CUSTOMER_DOCUMENTS_SQL),
    ("customer_documents_trimmed", core.customer_documents_trimmed, core.CUSTOMER_DOCUMENTS_TRIMMED_SQL),
    ("account_count", core.account_count, core.ACCOUNT_COUNT_SQL),
    ("total_balance", core.total_balance, core.TOTAL_BALANCE_SQL),
    ("account_list", core.account_list, core.ACCOUNT_LIST_SQL),
    ("average_balance", core.average_balance, core.AVERAGE_BALANCE_SQL),
    ("account_measures", core.account_measures, core.ACCOUNT_MEASURES_SQL),
    ("join_aggregates", core.join_aggregates, core.JOIN_AGGREGATES_SQL),
    ("divide_or_null", core.divide_or_null, core.DIVIDE_OR_NULL_SQL),
    ("round_half_up", core.round_half_up, core.ROUND_HALF_UP_SQL),
    ("cast_double", core.cast_double, core.CAST_DOUBLE_SQL),
    ("join_account_customer", core.join_account_customer, core.JOIN_ACCOUNT_CUSTOMER_SQL),
    ("distinct_rows", core.distinct_rows, core.DISTINCT_ROWS_SQL),
    ("parse_address", core.parse_address, core.PARSE_ADDRESS_SQL),
    ("parse_address_trimmed", core.parse_address_trimmed, core.PARSE_ADDRESS_TRIMMED_SQL),
    ("derive_columns", core.derive_columns, core.DERIVE_COLUMNS_SQL),
    ("project_columns", core.project_columns, core.PROJECT_COLUMNS_SQL),
    ("string_split", core.string_split, core.STRING_SPLIT_SQL),
    ("array_element", core.array_element, core.ARRAY_ELEMENT_SQL),
    ("balance_text_to_int", core.balance_text_to_int, core.BALANCE_TEXT_TO_INT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_output_schemas(spark, sf0001):
    assert same_shape(core.customer_account_summary(spark, sf0001).schema, SUMMARY)
    assert same_shape(core.customer_documents(spark, sf0001).schema, DOCUMENT)
