-- Recent teller transactions per branch, teller and booking date.
SELECT upper(trim(tbranch)) AS ac_branch, tellid AS grp, tellid AS teller_id, count(*) AS noof,
  CAST(sum(damount_amt) AS DECIMAL(28,2)) AS total_txn_amount, bank_date
FROM fund_transfers
WHERE upper(trim(channel)) = 'TELLER' AND bank_date >= {as_of} - INTERVAL 2 DAY
GROUP BY 1, tellid, bank_date
