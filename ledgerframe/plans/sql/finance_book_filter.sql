SELECT i.include_default, l.name, l.company, l.finance_book
FROM live l JOIN hier h ON h.company = l.company AND h.account = l.account
LEFT JOIN company c ON c.name = l.company
CROSS JOIN (VALUES (true), (false)) i(include_default)
WHERE l.finance_book IS NULL OR l.finance_book = '' OR (i.include_default AND l.finance_book = c.default_finance_book)
