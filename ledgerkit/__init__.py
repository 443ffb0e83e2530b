"""ledgerkit: batch and streaming customer/account analytics on Spark.

Account, customer and address feeds go in; per-customer account summaries,
customer documents (name, accounts and a parsed address) and data-quality and
reporting tables come out. Every step is a DataFrame function built from Spark
built-ins, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
