SELECT company, row_no, row_kind, root_type, account, account_name, parent_account, indent, is_group, period_end, amount
FROM assembled
