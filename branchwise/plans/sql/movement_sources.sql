-- Large account movements with that day's transfers of the account.
WITH large AS (
  SELECT ac_branch, account, dr_cr_movement AS movement, CAST(bank_date AS DATE) AS day FROM {sql:large_debit_movements}
  UNION ALL SELECT ac_branch, account, dr_cr_movement, CAST(bank_date AS DATE) FROM {sql:large_credit_movements}
),
once AS (SELECT DISTINCT * FROM fund_transfers),
ends AS (
  SELECT CAST(bank_date AS DATE) AS day, ft_cr_acc_no AS account, ft_dr_acc_no AS party, damount_amt AS received, NULL AS paid FROM once
  UNION ALL SELECT CAST(bank_date AS DATE), ft_dr_acc_no, ft_cr_acc_no, NULL, damount_amt FROM once
),
own AS (SELECT d.account, e.party, e.received, e.paid FROM large d JOIN ends e ON e.account = d.account AND e.day = d.day),
main AS (
  SELECT account, party, sum(coalesce(received, 0) + coalesce(paid, 0)) AS total FROM own WHERE party IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY total DESC, party) = 1
),
sums AS (SELECT account, sum(received) AS received, count(received) AS n_received, sum(paid) AS paid, count(paid) AS n_paid FROM own GROUP BY 1)
SELECT d.ac_branch, d.account, d.movement, coalesce(s.received, 0) AS received, coalesce(s.n_received, 0) AS n_received,
  coalesce(s.paid, 0) AS paid, coalesce(s.n_paid, 0) AS n_paid,
  d.movement - coalesce(s.received, 0) + coalesce(s.paid, 0) AS unexplained, m.party AS main_party, m.total AS main_amount
FROM large d LEFT JOIN sums s USING (account) LEFT JOIN main m USING (account)
