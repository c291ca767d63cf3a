-- Every transfer counted and summed per branch, booking date, narrative and channel.
SELECT upper(trim(tbranch)) AS ac_branch, bank_date, narrative AS txn_type,
  CAST(sum(damount_amt) AS DECIMAL(28,2)) AS amount, count(*) AS noof_txn, channel AS txn_mode
FROM fund_transfers
GROUP BY 1, bank_date, narrative, channel
