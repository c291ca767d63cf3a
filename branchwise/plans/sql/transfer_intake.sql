-- Every different transfer row, how often it was delivered, and whether its ftid is in conflict.
WITH once AS (SELECT *, count(*) AS deliveries FROM fund_transfers GROUP BY ALL)
SELECT ftid, upper(trim(tbranch)) AS ac_branch, channel, bank_date, damount_amt, deliveries,
  CASE WHEN count(*) OVER (PARTITION BY ftid) > 1 THEN 'conflict' ELSE 'accepted' END AS status
FROM once
