"""Fixed labels and enumerations that statements must reproduce verbatim."""

# The three balance-sheet sections, in statement order.
SECTIONS = ("Asset", "Liability", "Equity")

# Section total labels as the statement core emits them.
SECTION_TOTAL_LABELS = {
    "Asset": "Total Asset (Debit)",
    "Liability": "Total Liability (Credit)",
    "Equity": "Total Equity (Credit)",
}

# Filing labels of the statutory balance sheet: exact-match renames of section totals.
FILING_RENAMES = {
    "Total Asset (Debit)": "Total Current Assets (Debit)",
    "Total Liability (Credit)": "Total Current Liabilities (Credit)",
}

# Derived-row labels.
PROVISIONAL_LABEL = "Provisional Profit / Loss (Credit)"
TOTAL_CREDIT_LABEL = "Total (Credit)"
UNCLOSED_LABEL = "Unclosed Fiscal Years Profit / Loss (Credit)"
UNCLOSED_MESSAGE = "Previous Financial Year is not closed"
NO_RATE_MESSAGE = "No exchange rate to {}"
SCHEDULE_TOTAL_LABEL = "Total"

# Chart series names per section.
SERIES_NAMES = {"Asset": "Assets", "Liability": "Liabilities", "Equity": "Equity"}

# Valid schedule tags: 'SCHED 1' to 'SCHED 23', compared exactly.
SCHEDULE_TAGS = tuple(f"SCHED {i}" for i in range(1, 24))

# Periodicities and their length in months.
PERIOD_MONTHS = {"Yearly": 12, "Half-Yearly": 6, "Quarterly": 3, "Monthly": 1}

# Report names of queued requests.
STATUTORY_REPORT = "Statutory Balance Sheet"
SCHEDULE_REPORT = "Schedule Balance Sheet"

# Presentation currencies a request may ask for.
PRESENTATION_CURRENCIES = ("PHP", "USD", "SGD")

# Debit-natured root types; the others are credit-natured.
DEBIT_NATURED = ("Asset", "Expense")
