-- Recent local-currency balances on the unmapped suspense line.
SELECT upper(trim(comp)) AS ac_branch, line_name, lcy_open_bal, lcy_close_bal, bank_date
FROM gl_balances
WHERE bank_date >= {as_of} - INTERVAL 2 DAY AND upper(trim(gl_line)) = 'MACGL.9999'
  AND lcy_close_bal IS NOT NULL AND upper(trim(ccy)) = 'LOCAL'
