-- Recent cash ledger lines.
SELECT upper(trim(comp)) AS ac_branch, line_name AS grp, gl_line, bank_date, ccy AS currency,
  lcy_open_bal, lcy_close_bal
FROM gl_balances WHERE bank_date >= {as_of} - INTERVAL 2 DAY AND contains(upper(mis_group_name), 'CASH')
