"""The full job end to end on small delivered CSV files, including a run
after a stopped document write. The files are made up for the test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from ledgerkit.sources.parquet import write_parquet

from .conftest import rows_of

ACCOUNTS_CSV = """customerId,accountId,balance
C1,A02,100
C1,A01,50
C1,A03,50
C2,A04,-7
C3,A05,10
C3,A06,oops
C4,A07,10
C4,,30
C5,,40
C6,A08,
C7,A09,5
C7,A09,5
C8,A10,2147483647
C8,A11,2147483647,extra
C99,A12,1
,A13,1
"""
CUSTOMERS_CSV = """customerId,forename,surname
C1,Ada,Stone
C1,Ada,Stone
C2,Bo,Reed
C2,Bo,Rush
C3,Cy,Lake
C4,Di,Moss
C5,Ed,Fern

C6,Fay,Oak
C7,Gus,Pine
C8,Hal,Ash
C9,Ivy,Elm
,Jo,Birch
"""
ADDRESSES_CSV = """addressId,customerId,address
D1,C1,"12, Mill Road, Leeds, United Kingdom"
D2,C1,"12, Mill Road, Leeds, United Kingdom"
D3,C2,"7,Quay Lane,Cork,Ireland"
D4,C3,9 Elm Street
D5,C4,"3, Flat 2, Hill Road, Perth, Australia"
D6,C5,"4,,Oslo,"
D7,C6,
D8,C9,"1, Bay Road, Nice, France"
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_single_file_is_gathered_from_stored_columns(spark, workdir):
    # Long lists of similar texts: shuffled as rows, they would take many times their stored size.
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")) / "ledgerkit"
    before = set(folder.glob("parts-*"))
    rows = spark.range(0, 4000, 1, 4).selectExpr("id", "transform(sequence(1, 50), i -> concat('ACC', id * 50 + i)) AS accounts")
    write_parquet(rows, f"{workdir}/single", single_file=True)
    (parts,) = set(folder.glob("parts-*")) - before
    assert len(list(parts.glob("*.parquet"))) == 4
    assert len(list(Path(f"{workdir}/single").glob("*.parquet"))) == 1
    assert rows_of(spark.read.parquet(f"{workdir}/single")) == rows_of(rows)
