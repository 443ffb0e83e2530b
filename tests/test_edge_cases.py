"""Small hand-built inputs with their expected rows worked out by hand.

All IDs, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.text import parse_int_text
from ledgerkit.operators import customers as cust_ops
from ledgerkit.operators import quality
from ledgerkit.schemas import ACCOUNT, SUMMARY, SchemaMismatch, conform, same_shape
from ledgerkit.sources.feeds import typed_accounts, typed_addresses, typed_customers
from ledgerkit.sources.parquet import IncompleteOutput, read_parquet, write_parquet

from .conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

ACCOUNT_ROWS = [
    ("C1", "A02", "100"),
    ("C1", "A01", "50"),
    ("C1", "A03", "50"),
    ("C2", "A04", "-7"),
    ("C3", "A05", "10"),
    ("C3", "A06", "oops"),
    ("C4", "A07", "10"),
    ("C4", "", "30"),
    ("C5", "", "40"),
    ("C6", "A08", ""),
    ("C7", "A09", "5"),
    ("C7", "A09", "5"),
    ("C8", "A10", "2147483647"),
    ("C8", "A11", "2147483647"),
    ("C99", "A12", "1"),
    ("", "A13", "1"),
]
CUSTOMER_ROWS = [
    ("C1", "Ada", "Stone"),
    ("C1", "Ada", "Stone"),
    ("C2", "Bo", "Reed"),
    ("C2", "Bo", "Rush"),
    ("C3", "Cy", "Lake"),
    ("C4", "Di", "Moss"),
    ("C5", "Ed", "Fern"),
    ("C6", "Fay", "Oak"),
    ("C7", "Gus", "Pine"),
    ("C8", "Hal", "Ash"),
    ("C9", "Ivy", "Elm"),
    (None, "Jo", "Birch"),
]
ADDRESS_ROWS = [
    ("D1", "C1", "12, Mill Road, Leeds, United Kingdom"),
    ("D2", "C1", "12, Mill Road, Leeds, United Kingdom"),
    ("D3", "C2", "7,Quay Lane,Cork,Ireland"),
    ("D4", "C3", "9 Elm Street"),
    ("D5", "C4", "3, Flat 2, Hill Road, Perth, Australia"),
    ("D6", "C5", "4,,Oslo,"),
    ("D7", "C6", None),
    ("D8", "C9", "1, Bay Road, Nice, France"),
]

EXPECTED_SUMMARY = [
    ("C1", "Ada", "Stone", ["A01", "A02", "A03"], 200, 3, 66.67),
    ("C2", "Bo", "Reed", ["A04"], -7, 1, -7.0),
    ("C2", "Bo", "Rush", ["A04"], -7, 1, -7.0),
    ("C3", "Cy", "Lake", ["A05", "A06"], 10, 2, 5.0),
    ("C4", "Di", "Moss", ["A07"], 40, 1, 40.0),
    ("C5", "Ed", "Fern", [], 40, 0, None),
    ("C6", "Fay", "Oak", ["A08"], None, 1, None),
    ("C7", "Gus", "Pine", ["A09", "A09"], 10, 2, 5.0),
    ("C8", "Hal", "Ash", ["A10", "A11"], 4294967294, 2, 2147483647.0),
]
EXPECTED_DOCUMENTS = [
    ("C1", "Ada", "Stone", ["A01", "A02", "A03"], "12", " Mill Road", " Leeds", " United Kingdom"),
    ("C1", "Ada", "Stone", ["A01", "A02", "A03"], "12", " Mill Road", " Leeds", " United Kingdom"),
    ("C2", "Bo", "Reed", ["A04"], "7", "Quay Lane", "Cork", "Ireland"),
    ("C2", "Bo", "Rush", ["A04"], "7", "Quay Lane", "Cork", "Ireland"),
    ("C3", "Cy", "Lake", ["A05", "A06"], "9 Elm Street", None, None, None),
    ("C4", "Di", "Moss", ["A07"], "3", " Flat 2", " Hill Road", " Perth"),
    ("C5", "Ed", "Fern", [], "4", "", "Oslo", ""),
    ("C6", "Fay", "Oak", ["A08"], None, None, None, None),
]


@pytest.fixture()
def feeds(spark):
    accounts = spark.createDataFrame(
        [(c, a, b, T0, T0) for c, a, b in ACCOUNT_ROWS],
        "customerID string, accountID string, balance string, as_of timestamp, loaded_at timestamp",
    )
    customers = spark.createDataFrame(
        [(c, f, s, T0) for c, f, s in CUSTOMER_ROWS], "customerID string, forename string, surname string, loaded_at timestamp"
    )
    addresses = spark.createDataFrame(
        [(i, c, a, T0) for i, c, a in ADDRESS_ROWS], "addressID string, customerID string, address string, loaded_at timestamp"
    )
    return (
        typed_accounts(accounts).select("customerID", "accountID", "balance"),
        typed_customers(customers).select("customerID", "forename", "surname"),
        typed_addresses(addresses).select("addressID", "customerID", "address"),
    )


def _expected(spark, rows, schema):
    return rows_of(spark.createDataFrame(rows, schema))


def test_summary_edge_cases(spark, feeds):
    accounts, customers, _ = feeds
    summary = cust_ops.summarize(accounts, customers)
    assert same_shape(summary.schema, SUMMARY)
    assert rows_of(summary) == _expected(spark, EXPECTED_SUMMARY, SUMMARY)


def test_documents_edge_cases(spark, feeds):
    accounts, customers, addresses = feeds
    docs = cust_ops.documents(cust_ops.summarize(accounts, customers), addresses)
    assert rows_of(docs) == _expected(spark, EXPECTED_DOCUMENTS, docs.schema)


def test_trimmed_documents_parse_alike(spark, feeds):
    accounts, customers, addresses = feeds
    docs = cust_ops.documents(cust_ops.summarize(accounts, customers), addresses, trim=True)
    c1 = docs.where("customerID = 'C1'").select("streetName", "city", "country").distinct().collect()
    assert [tuple(r) for r in c1] == [("Mill Road", "Leeds", "United Kingdom")]


@pytest.mark.parametrize(
    "text,value",
    [
        (None, None),
        ("", None),
        (" 40", None),
        ("40 ", None),
        ("12.50", None),
        ("1,200", None),
        ("1e3", None),
        ("0x1F", None),
        ("2147483648", None),
        ("-2147483649", None),
        ("-", None),
        ("+", None),
        ("oops", None),
        ("40\n", None),
        ("+15", 15),
        ("-7", -7),
        ("007", 7),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("٣٤", 34),  # Arabic-Indic digits
        ("００７", 7),  # fullwidth digits
        ("\U0001d7d0", 2),  # mathematical bold digit two
    ],
)
def test_balance_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "b string")
    assert df.select(parse_int_text("b")).first()[0] == value


def test_conform_accepts_case_order_extras_and_widening(spark):
    df = spark.createDataFrame([(1, "x", "C", 5)], "extra int, AccountId string, CUSTOMERID string, BALANCE short")
    out = conform(df, ACCOUNT)
    assert out.columns == ["customerID", "accountID", "balance"]
    assert out.first() == ("C", "x", 5)


@pytest.mark.parametrize(
    "ddl",
    [
        "customerID string, accountID string",  # missing balance
        "customerID string, accountID string, balance bigint",  # narrowing
        "customerID string, accountID string, balance string",  # narrowing
        "customerID string, accountID int, balance int",  # number is not text
    ],
)
def test_conform_rejects(spark, ddl):
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([], ddl), ACCOUNT)


def test_overwrite_single_file_and_commit_marker(spark, workdir):
    path = os.path.join(workdir, "out")
    many = spark.range(100).repartition(5).withColumn("b", F.col("id") % 3)
    write_parquet(many, path)
    write_parquet(many.where("b = 0"), path, single_file=True)
    data_files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(data_files) == 1
    back = read_parquet(spark, path)
    assert back.count() == 34 and back.where("b <> 0").count() == 0
    os.remove(os.path.join(path, "_SUCCESS"))
    with pytest.raises(IncompleteOutput):
        read_parquet(spark, path)
    with pytest.raises(IncompleteOutput):
        read_parquet(spark, os.path.join(workdir, "missing"))


def test_late_rows_boundary(spark):
    day = dt.datetime(2026, 5, 10, 23, 0, 0)
    edge = dt.datetime(2026, 5, 13, 0, 0, 0)  # end of 10 May + 48 hours
    rows = [
        ("C1", "A1", day, edge - dt.timedelta(microseconds=1)),
        ("C1", "A2", day, edge),
        ("C1", "A3", day, edge + dt.timedelta(days=3, hours=1)),
        ("C1", "A4", None, edge),
    ]
    df = spark.createDataFrame(rows, "customerID string, accountID string, as_of timestamp, loaded_at timestamp")
    late = {r["accountID"]: r["days_late"] for r in quality.late_account_rows(df).collect()}
    assert late == {"A2": 2, "A3": 5}


def test_summary_plan_scans_each_input_once_without_python(spark, feeds, workdir):
    accounts, customers, _ = feeds
    a_path, c_path = os.path.join(workdir, "a"), os.path.join(workdir, "c")
    accounts.write.parquet(a_path)
    customers.write.parquet(c_path)
    summary = cust_ops.summarize(spark.read.parquet(a_path), spark.read.parquet(c_path))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        summary.explain()
    plan = out.getvalue()
    assert plan.count("FileScan parquet") == 2
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_field_count_survives_very_long_quoted_fields(spark):
    from ledgerkit.plans.files import file_profile

    # Made-up address line with a 20,000-character street.
    street = "Long Street " * 2000
    lines = [
        ("addresses_1.csv", 1, "addressId,customerId,address"),
        ("addresses_1.csv", 2, f'ADR1,C1,"1, {street}, Oslo, Norway"'),
        ("addresses_1.csv", 3, 'ADR2,C2,"a \\" quote, inside",x'),
        ("addresses_1.csv", 4, "ADR3"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    row = file_profile(df).first()
    assert (row["feed"], row["header_ok"], row["data_rows"], row["short_rows"], row["long_rows"]) == (
        "addresses", True, 3, 1, 1
    )


def test_stored_summary_reads_back_case_insensitively_without_extras(spark, feeds, workdir):
    accounts, customers, _ = feeds
    path = os.path.join(workdir, "stored")
    cust_ops.summarize(accounts, customers).withColumnRenamed("surname", "SURNAME").withColumn("extra", F.lit(1)).write.parquet(path)
    back = read_parquet(spark, path, SUMMARY)
    assert back.columns == SUMMARY.fieldNames()
    assert rows_of(back) == _expected(spark, EXPECTED_SUMMARY, SUMMARY)


def test_document_stage_reads_only_the_summary_columns_it_needs(spark, feeds, workdir):
    accounts, customers, addresses = feeds
    path = os.path.join(workdir, "summary-for-docs")
    write_parquet(cust_ops.summarize(accounts, customers), path)
    docs = cust_ops.documents(read_parquet(spark, path, SUMMARY), addresses)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        docs.explain()
    scan = [line for line in out.getvalue().splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1
    assert "ReadSchema: struct<customerID:string,forename:string,surname:string,accounts:array<string>>" in scan[0]
    assert "PushedFilters: [IsNotNull(customerID)]" in scan[0]


def test_empty_inputs_give_empty_outputs_with_the_right_schema(spark):
    accounts = spark.createDataFrame([], ACCOUNT)
    customers = spark.createDataFrame([], "customerID string, forename string, surname string")
    addresses = spark.createDataFrame([], "addressID string, customerID string, address string")
    summary = cust_ops.summarize(accounts, customers)
    docs = cust_ops.documents(summary, addresses)
    assert same_shape(summary.schema, SUMMARY) and summary.count() == 0
    assert docs.columns == ["customerID", "forename", "surname", "accounts", "streetNumber", "streetName", "city", "country"]
    assert docs.count() == 0


def test_cluster_settings_size_shuffles_from_the_input():
    from ledgerkit.session import cluster_conf

    small = cluster_conf()
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in small
    big = cluster_conf(100 * (1 << 40))  # 100 TiB of feeds
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]
