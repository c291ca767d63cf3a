-- Summed recent closing balance of the balancing lines per branch.
SELECT upper(trim(comp)) AS ac_branch, CAST(sum(lcy_close_bal) AS DECIMAL(28,2)) AS gl_difference
FROM gl_balances
WHERE bank_date >= {as_of} - INTERVAL 2 DAY AND starts_with(upper(gl_line), 'MACGL')
  AND right(gl_line, 4) <= '5860' AND upper(trim(ccy)) = 'LOCAL'
GROUP BY 1
