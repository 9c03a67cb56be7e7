SELECT g.name, g.creation, g.modified, g.docstatus, g.posting_date, g.fiscal_year, g.company, g.account, g.account_currency, g.debit, g.credit, g.debit_in_account_currency, g.credit_in_account_currency, g.party_type, g.party, g.cost_center, g.project, g.branch, g.finance_book, g.voucher_type, g.voucher_no, g.voucher_detail_no, g.against, g.remarks, g.is_opening, g.is_advance, g.is_cancelled, g.due_date
FROM cur g
LEFT JOIN company c ON c.name = g.company
LEFT JOIN account a ON a.company = g.company AND a.name = g.account
WHERE c.name IS NOT NULL AND a.name IS NOT NULL AND a.is_group <> 1 AND g.debit >= 0 AND g.credit >= 0
  AND NOT (g.debit <> 0 AND g.credit <> 0)
