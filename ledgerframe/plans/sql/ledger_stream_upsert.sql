SELECT name, modified, is_cancelled, docstatus, company, account, posting_date, debit, credit FROM cur
