SELECT name, creation, modified, docstatus, posting_date, fiscal_year, company, account, account_currency, debit, credit, debit_in_account_currency, credit_in_account_currency, party_type, party, cost_center, project, branch, finance_book, voucher_type, voucher_no, voucher_detail_no, against, remarks, is_opening, is_advance, is_cancelled, due_date FROM cur
