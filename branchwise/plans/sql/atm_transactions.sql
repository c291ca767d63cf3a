-- Recent ATM withdrawals per branch and ATM, the terminal matched with its branch.
SELECT upper(trim(f.tbranch)) AS ac_branch, upper(trim(f.tbranch)) AS grp, a.atm_name,
  CAST(sum(f.noof) AS BIGINT) AS noof_txn, CAST(sum(f.damount_amt) AS DECIMAL(28,2)) AS total_amount
FROM fund_transfers f JOIN atm_terminals a
  ON upper(trim(f.ft_termid)) = upper(trim(a.atm_terminal_id))
 AND upper(trim(f.tbranch)) = upper(trim(a.branch_short_code))
WHERE upper(trim(f.channel)) = 'ATM' AND f.dvalue_date >= {as_of} - INTERVAL 2 DAY
GROUP BY 1, a.atm_name
