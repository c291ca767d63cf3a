-- Recent deposit product movement per branch, the branch found by its name.
SELECT b.mnemonic AS ac_branch, b.mnemonic AS grp, g.line_name AS product_name, g.bank_date,
  CAST(sum(g.drcr) AS DECIMAL(28,2)) AS drcr_movement, CAST(sum(g.lcy_open_bal) AS DECIMAL(28,2)) AS opening_balance,
  CAST(sum(g.lcy_close_bal) AS DECIMAL(28,2)) AS closing_balance
FROM gl_balances g JOIN branch_directory b ON upper(trim(g.branch_name)) = upper(trim(b.name))
WHERE g.bank_date >= {as_of} - INTERVAL 2 DAY AND g.drcr IS NOT NULL AND g.drcr <> 0
GROUP BY b.mnemonic, g.line_name, g.bank_date
