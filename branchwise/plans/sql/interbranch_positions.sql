-- What each branch's account holders paid to and received from those of every other branch per day.
WITH held AS (SELECT account, min(upper(trim(ac_branch))) AS branch FROM account_live GROUP BY 1),
moved AS (
  SELECT CAST(t.bank_date AS DATE) AS bank_day, p.branch AS payer, r.branch AS payee, t.damount_amt AS amount
  FROM fund_transfers t LEFT JOIN held p ON p.account = t.ft_dr_acc_no LEFT JOIN held r ON r.account = t.ft_cr_acc_no
  WHERE p.branch IS DISTINCT FROM r.branch
),
sides AS (
  SELECT bank_day, payer AS ac_branch, payee AS counterparty, amount AS paid, 1 AS n_paid, 0 AS received, 0 AS n_received FROM moved
  UNION ALL SELECT bank_day, payee, payer, 0, 0, amount, 1 FROM moved
)
SELECT bank_day, ac_branch, counterparty, sum(paid) AS paid, sum(n_paid) AS n_paid, sum(received) AS received, sum(n_received) AS n_received,
  sum(received) - sum(paid) AS net
FROM sides WHERE ac_branch IS NOT NULL GROUP BY 1, 2, 3
