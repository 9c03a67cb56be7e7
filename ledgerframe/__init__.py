"""ledgerframe: multi-company financial statements as Spark DataFrame jobs.

The library turns a general-ledger posting feed and its master data (chart of
accounts, companies, fiscal years, exchange rates) into balance sheets and
schedule statements for every company in one job. Every operator is a
DataFrame-in, DataFrame-out transformation built from Spark's own functions;
money stays in exact decimals throughout.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
