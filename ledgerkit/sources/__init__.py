"""Sources and sinks: landed Parquet feeds, delivered CSV files, stage outputs."""
from .feeds import FeedFolder, typed_accounts, typed_addresses, typed_customers
from .parquet import IncompleteOutput, is_committed, read_parquet, write_parquet

__all__ = [
    "FeedFolder",
    "IncompleteOutput",
    "is_committed",
    "read_parquet",
    "typed_accounts",
    "typed_addresses",
    "typed_customers",
    "write_parquet",
]
