-- Daily deposit balance per branch over every ledger date.
SELECT upper(trim(comp)) AS ac_branch, bank_date, CAST(sum(lcy_close_bal) AS DECIMAL(28,2)) AS balance
FROM gl_balances WHERE starts_with(upper(gl_line), 'DEPGL')
GROUP BY 1, 2
