"""Run queued statement requests.

The queue is parsed and validated with Spark (``sources.requests``). Requests
that ask for the same periods, books, dimensions and currency share one
statement plan over all their companies, however many these are; the report,
level and view that each asks for are cut from its lines. So the number of
plans follows from the options in use, not from the number of companies.
Invalid requests and failed plans are recorded with their error instead of
ending the batch.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.operators import presentation as P
from ledgerframe.operators import schedules as SC
from ledgerframe.operators.ledger import live_postings
from ledgerframe.plans import statements as ST
from ledgerframe.sources import requests as R
from ledgerframe.sources.scratch import stage
from ledgerframe.sources.tables import Tables

SHARED_OPTIONS = [
    "filter_based_on", "from_fiscal_year", "to_fiscal_year", "period_start_date", "period_end_date", "periodicity",
    "accumulated_values", "include_default_book_entries", "currency", "branch", "cost_center", "project",
]
PLANS_AT_ONCE = 8
RESULT = (
    "schedule string, company string, row_no int, row_kind string, account string, account_name string, indent int, "
    "is_group boolean, period_end date, amount decimal(38,9), growth double, request string"
)
LINE_KEY = ["company", "row_no", "period_end"]


def _values(raw: str | None) -> tuple[str, ...]:
    """A dimension selection given as a JSON list or a plain string."""
    if raw is None or raw.strip() in ("", "[]", '""'):
        return ()
    try:
        parsed = json.loads(raw)
    except ValueError:
        return (raw,)
    if isinstance(parsed, list):
        return tuple(str(v) for v in parsed if v not in (None, ""))
    return (str(parsed),)


def queued_requests(tables: Tables) -> DataFrame:
    """Parsed requests that still wait, with their shared options in one form.

    Options that a request's basis does not use are null, and so is a currency
    that is the company's own. Requests with equal options have equal ``plan``.
    """
    queue = tables.prepared_report.where(F.col("status") == "Queued")
    company = tables.company.select(F.col("name").alias("company"), "default_currency")
    by_dates = F.col("filter_based_on") == "Date Range"
    asked = F.nullif("presentation_currency", F.lit(""))
    parsed = R.parse_requests(queue, tables.company, tables.fiscal_year).join(company, "company", "left")
    requests = parsed.select(
        "name", "report_name", "company", "level", "selected_view", "valid", "error",
        F.when(by_dates, "Date Range").otherwise("Fiscal Year").alias("filter_based_on"),
        *[F.when(~by_dates | by_dates.isNull(), F.col(c)).alias(c) for c in ("from_fiscal_year", "to_fiscal_year")],
        *[F.when(by_dates, F.col(c)).alias(c) for c in ("period_start_date", "period_end_date")],
        "periodicity", "accumulated_values", "include_default_book_entries",
        F.when(~asked.eqNullSafe(F.col("default_currency")), asked).alias("currency"),
        *[F.when(R.selected(F.col(c)), F.col(c)).alias(c) for c in ("branch", "cost_center", "project")],
    )
    return requests.withColumn("plan", F.md5(F.to_json(F.struct(*SHARED_OPTIONS))))


def statement_options(shared) -> ST.StatementOptions:
    """Statement options of the requests that share them."""
    by_dates = shared["filter_based_on"] == "Date Range"
    return ST.StatementOptions(
        from_fiscal_year=shared["from_fiscal_year"],
        to_fiscal_year=shared["to_fiscal_year"],
        start_date=dt.date.fromisoformat(shared["period_start_date"]) if by_dates else None,
        end_date=dt.date.fromisoformat(shared["period_end_date"]) if by_dates else None,
        periodicity=shared["periodicity"],
        accumulated=shared["accumulated_values"],
        include_default_book=shared["include_default_book_entries"],
        dimensions={c: _values(shared[c]) for c in ("branch", "cost_center", "project") if shared[c]},
        presentation_currency=shared["currency"],
    )


def requested_lines(tables: Tables, chart, requests: DataFrame, options: ST.StatementOptions) -> DataFrame:
    """Result rows of requests that share ``options``, over a ledger that is already live."""
    wanted = requests.select(F.col("name").alias("request"), "company", "report_name", "level", "selected_view")
    postings = tables.gl_entry.join(wanted.select("company").distinct(), "company", "left_semi")
    prep = ST.prepare(replace(tables, gl_entry=postings), options, chart, postings_are_live=True)
    core = stage(ST.core_statement(prep).lines)
    statutory = P.label_rename(core).join(wanted.where(F.col("report_name") == L.STATUTORY_REPORT), "company")
    shown = F.coalesce(F.col("indent"), F.lit(0)) + 1 <= F.try_to_number(F.col("level"), F.lit("9"))
    growth = P.growth_view(core).select(*LINE_KEY, "growth")
    statutory = (
        statutory.where((F.col("level") == "All") | shown)
        .join(growth, LINE_KEY, "left")
        .withColumn("growth", F.when(F.col("selected_view") == "Growth", F.col("growth")))
    )
    by_schedule = SC.schedule_statement(core, tables.account).join(wanted.where(F.col("report_name") == L.SCHEDULE_REPORT), "company")
    columns = [part.split()[0] for part in RESULT.split(", ")]
    return statutory.unionByName(by_schedule, allowMissingColumns=True).select(*columns)


def report_request_batch(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    """Run every valid queued request, in a folder of this run alone.

    Writes the lines of all results to ``out``/results, by request, and one row
    per request to ``out``/status, which is returned: ``status`` is Completed,
    Invalid or Failed, with the error of the last two.
    """
    requests = stage(queued_requests(tables))
    valid = requests.where("valid")
    live = stage(live_postings(tables.gl_entry).join(valid.select("company").distinct(), "company", "left_semi"))
    shared_tables, chart = replace(tables, gl_entry=live), ST.resolve_chart(tables)
    results, failed = f"{out}/results", {}
    spark.createDataFrame([], RESULT).write.mode("append").partitionBy("request").parquet(results)

    def run(shared) -> DataFrame | None:
        try:
            return stage(requested_lines(shared_tables, chart, valid.where(F.col("plan") == shared["plan"]), statement_options(shared)))
        except (ValueError, PySparkException) as error:
            failed[shared["plan"]] = str(error)

    # One plan has too little work to keep a cluster busy.
    with ThreadPoolExecutor(PLANS_AT_ONCE) as pool:
        for lines in pool.map(run, valid.select("plan", *SHARED_OPTIONS).distinct().collect()):
            if lines is not None:
                lines.write.mode("append").partitionBy("request").parquet(results)
    written = spark.read.schema(RESULT).parquet(results).groupBy(F.col("request").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    failures = spark.createDataFrame(list(failed.items()), "plan string, failure string")
    done = F.col("valid") & F.col("failure").isNull()
    status = requests.join(written, "name", "left").join(failures, "plan", "left").select(
        "name", "report_name", "company",
        F.when(done, "Completed").when(F.col("valid"), "Failed").otherwise("Invalid").alias("status"),
        F.coalesce("error", "failure").alias("error"),
        F.when(done, F.coalesce("rows", F.lit(0))).alias("rows"),
        F.when(done, F.concat(F.lit(f"{results}/request="), "name")).alias("output"),
    )
    status.write.mode("overwrite").parquet(f"{out}/status")
    return spark.read.schema(status.schema).parquet(f"{out}/status")
