-- Recent fund transfers per branch and known transfer type.
SELECT upper(trim(f.tbranch)) AS ac_branch, upper(trim(f.ft_txn_type)) AS ft_txn_type, t.txn_desc AS transaction_type,
  count(*) AS noof, CAST(sum(f.debited_amt) AS DECIMAL(28,2)) AS txn_amount, f.bank_date
FROM fund_transfers f JOIN transfer_types t ON upper(trim(f.ft_txn_type)) = upper(trim(t.txn_id))
WHERE upper(trim(f.channel)) IN ('FT', 'CLEARING') AND f.bank_date >= {as_of} - INTERVAL 2 DAY
GROUP BY 1, 2, t.txn_desc, f.bank_date
