"""Declared schemas of the ledger feed and master tables.

Readers always apply these schemas instead of inferring them, so a file with a
drifting column type fails loudly instead of silently changing arithmetic.
Money is ``decimal(21,9)`` on the feed.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(21, 9)
# Aggregated money: wide enough for sums over any ledger size.
SUM_MONEY = T.DecimalType(38, 9)
CENTS = T.DecimalType(38, 2)

GL_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("creation", T.TimestampNTZType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("docstatus", T.IntegerType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("fiscal_year", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_currency", T.StringType()),
        T.StructField("debit", MONEY),
        T.StructField("credit", MONEY),
        T.StructField("debit_in_account_currency", MONEY),
        T.StructField("credit_in_account_currency", MONEY),
        T.StructField("party_type", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("finance_book", T.StringType()),
        T.StructField("voucher_type", T.StringType()),
        T.StructField("voucher_no", T.StringType()),
        T.StructField("voucher_detail_no", T.StringType()),
        T.StructField("against", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("is_opening", T.StringType()),
        T.StructField("is_advance", T.StringType()),
        T.StructField("is_cancelled", T.IntegerType()),
        T.StructField("due_date", T.DateType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("parent_account", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("root_type", T.StringType()),
        T.StructField("report_type", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("is_group", T.IntegerType()),
        T.StructField("account_currency", T.StringType()),
        T.StructField("schedule", T.StringType()),
        T.StructField("disabled", T.IntegerType()),
        T.StructField("creation", T.TimestampNTZType()),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("default_currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_group", T.IntegerType()),
        T.StructField("parent_company", T.StringType()),
        T.StructField("default_finance_book", T.StringType()),
        T.StructField("chart_of_accounts", T.StringType()),
        T.StructField("fiscal_year_start", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("date_of_establishment", T.DateType()),
        T.StructField("creation", T.TimestampNTZType()),
    ]
)

COST_CENTER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("cost_center_name", T.StringType()),
        T.StructField("parent_cost_center", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("is_group", T.IntegerType()),
        T.StructField("disabled", T.IntegerType()),
        T.StructField("creation", T.TimestampNTZType()),
    ]
)

FISCAL_YEAR = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year_start_date", T.DateType()),
        T.StructField("year_end_date", T.DateType()),
        T.StructField("is_short_year", T.IntegerType()),
        T.StructField("disabled", T.IntegerType()),
        T.StructField("companies", T.ArrayType(T.StringType())),
        T.StructField("creation", T.TimestampNTZType()),
    ]
)

CURRENCY_EXCHANGE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("for_buying", T.IntegerType()),
        T.StructField("for_selling", T.IntegerType()),
        T.StructField("creation", T.TimestampNTZType()),
    ]
)

PREPARED_REPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("filters", T.StringType()),
        T.StructField("queued_by", T.StringType()),
        T.StructField("creation", T.TimestampNTZType()),
        T.StructField("report_end_time", T.TimestampNTZType()),
        T.StructField("error_message", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

TABLES = {
    "gl_entry": GL_ENTRY,
    "account": ACCOUNT,
    "company": COMPANY,
    "cost_center": COST_CENTER,
    "fiscal_year": FISCAL_YEAR,
    "currency_exchange": CURRENCY_EXCHANGE,
    "prepared_report": PREPARED_REPORT,
}
