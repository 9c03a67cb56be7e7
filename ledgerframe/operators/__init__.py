"""DataFrame transformations: ledger hygiene, chart, balances, statements, schedules."""
