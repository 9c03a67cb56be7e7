"""Queued statement requests: JSON filters parsed into typed, validated options.

Parsing runs as Spark expressions over the whole queue (``from_json`` with a
schema that reads every option as text), so malformed requests are flagged
with their first defect instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import blank

OPTION_FIELDS = (
    "company",
    "filter_based_on",
    "period_start_date",
    "period_end_date",
    "from_fiscal_year",
    "to_fiscal_year",
    "periodicity",
    "accumulated_values",
    "include_default_book_entries",
    "presentation_currency",
    "level",
    "selected_view",
    "cost_center",
    "project",
    "branch",
)
# Every option is read as text: numbers, booleans and lists keep their JSON spelling.
FILTERS_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in OPTION_FIELDS])

PARSED = [
    "name",
    "report_name",
    "company",
    "filter_based_on",
    "from_fiscal_year",
    "to_fiscal_year",
    "periodicity",
    "accumulated_values",
    "include_default_book_entries",
    "presentation_currency",
    "level",
    "valid",
    "error",
]


def _check(value: Column) -> Column:
    """A 0/1 check given as a number or a string; absent means on."""
    return (
        F.when(value.isNull(), F.lit(True))
        .when(value.isin("1"), F.lit(True))
        .when(value.isin("0"), F.lit(False))
    )


def _date(value: Column) -> Column:
    """An ISO date, or null when the text is not one (bad input must not fail the batch)."""
    return F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")


def selected(value: Column) -> Column:
    """Whether a dimension option names any value."""
    return ~(blank(value) | value.isin("[]", '""'))


def parse_requests(prepared_report: DataFrame, company: DataFrame, fiscal_year: DataFrame) -> DataFrame:
    """One row per queued request: typed options, ``valid`` and the first ``error``."""
    is_object = F.json_object_keys("filters").isNotNull()
    parsed = prepared_report.select(
        "name",
        "report_name",
        is_object.alias("_object"),
        F.when(is_object, F.from_json("filters", FILTERS_SCHEMA)).alias("f"),
    )
    companies = company.select(F.col("name").alias("_company"), F.lit(True).alias("_company_known"))
    years = fiscal_year.where(F.col("disabled") == 0).select(F.col("name").alias("_fy"), "year_start_date")
    from_years = years.select(F.col("_fy").alias("_from"), F.col("year_start_date").alias("_from_start"))
    to_years = years.select(F.col("_fy").alias("_to"), F.col("year_start_date").alias("_to_start"))
    f = F.col("f")
    statutory = F.col("report_name") == L.STATUTORY_REPORT
    rows = (
        parsed.select(
            "*",
            f["company"].alias("_company"),
            f["from_fiscal_year"].alias("_from"),
            f["to_fiscal_year"].alias("_to"),
        )
        .join(companies, "_company", "left")
        .join(from_years, "_from", "left")
        .join(to_years, "_to", "left")
    )
    start = _date(f["period_start_date"])
    end = _date(f["period_end_date"])
    by_dates = f["filter_based_on"] == "Date Range"
    bad_years = (
        f["from_fiscal_year"].isNull()
        | f["to_fiscal_year"].isNull()
        | F.col("_from_start").isNull()
        | F.col("_to_start").isNull()
        | (F.col("_from_start") > F.col("_to_start"))
    )
    bad_dates = start.isNull() | end.isNull() | (start > end)
    level = F.when(statutory, F.coalesce(f["level"], F.lit("All")))
    currency = f["presentation_currency"]
    error = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("_company_known").isNull(), F.lit("unknown_company"))
        .when(F.when(by_dates, bad_dates).otherwise(bad_years), F.lit("bad_range"))
        .when(~F.coalesce(f["periodicity"].isin(*L.PERIOD_MONTHS), F.lit(False)), F.lit("bad_periodicity"))
        .when(statutory & ~level.isin("1", "2", "3", "4", "All"), F.lit("bad_level"))
        .when(~blank(currency) & ~currency.isin(*L.PRESENTATION_CURRENCIES), F.lit("bad_currency"))
        .when(
            (F.col("report_name") == L.SCHEDULE_REPORT) & (selected(f["cost_center"]) | selected(f["project"])),
            F.lit("dimension_not_allowed"),
        )
    )
    return rows.select(
        "name",
        "report_name",
        f["company"].alias("company"),
        f["filter_based_on"].alias("filter_based_on"),
        f["from_fiscal_year"].alias("from_fiscal_year"),
        f["to_fiscal_year"].alias("to_fiscal_year"),
        f["periodicity"].alias("periodicity"),
        F.when(F.col("_object"), _check(f["accumulated_values"])).alias("accumulated_values"),
        F.when(F.col("_object"), _check(f["include_default_book_entries"])).alias("include_default_book_entries"),
        currency.alias("presentation_currency"),
        F.when(F.col("_object"), level).alias("level"),
        error.isNull().alias("valid"),
        error.alias("error"),
        f["period_start_date"].alias("period_start_date"),
        f["period_end_date"].alias("period_end_date"),
        f["branch"].alias("branch"),
        f["cost_center"].alias("cost_center"),
        f["project"].alias("project"),
        f["selected_view"].alias("selected_view"),
    )


def request_companies(prepared_report: DataFrame) -> DataFrame:
    """Requests whose filters are a JSON object, with their company and currency."""
    is_object = F.json_object_keys("filters").isNotNull()
    f = F.from_json("filters", FILTERS_SCHEMA)
    return prepared_report.where(is_object).select(
        "name", f["company"].alias("company"), f["presentation_currency"].alias("presentation_currency")
    )
