-- Loans standing at the start of the day and a day earlier, per branch and segment, with budgets.
WITH moments AS (SELECT 0 AS ago, date_trunc('day', {as_of}) AS moment UNION ALL SELECT 1, date_trunc('day', {as_of}) - INTERVAL 1 DAY),
latest AS (
  SELECT m.ago, l.* FROM moments m JOIN loan_snapshots l ON l.bank_date < m.moment
  QUALIFY row_number() OVER (PARTITION BY m.ago, contract ORDER BY bank_date DESC, limit_amt DESC NULLS LAST, outstanding_amt DESC NULLS LAST) = 1
),
standing AS (
  SELECT ago, upper(trim(tbranch)) AS ac_branch, upper(trim(segment)) AS segment, limit_amt, outstanding_amt
  FROM latest WHERE lower(trim(coalesce(remarks, ''))) <> 'closed'
),
budgets AS (
  SELECT upper(trim(branch)) AS ac_branch, upper(trim(grp)) AS segment, sum(budget) AS monthly_budget,
    sum(ashad_end_actual) AS ashad_end_actual, CAST(sum(count_ashad) AS BIGINT) AS ashad_end_noof
  FROM budget_marts WHERE upper(trim(mart)) = 'LOAN' GROUP BY 1, 2
),
keys AS (SELECT ac_branch, segment FROM standing UNION SELECT ac_branch, segment FROM budgets)
SELECT k.ac_branch, k.segment,
  (SELECT coalesce(sum(limit_amt), 0) FROM standing s WHERE ago = 0 AND s.ac_branch = k.ac_branch AND s.segment IS NOT DISTINCT FROM k.segment) AS currlimit,
  (SELECT coalesce(sum(outstanding_amt), 0) FROM standing s WHERE ago = 0 AND s.ac_branch = k.ac_branch AND s.segment IS NOT DISTINCT FROM k.segment) AS currout,
  (SELECT count(*) FROM standing s WHERE ago = 0 AND s.ac_branch = k.ac_branch AND s.segment IS NOT DISTINCT FROM k.segment) AS currnooff,
  (SELECT coalesce(sum(outstanding_amt), 0) FROM standing s WHERE ago = 1 AND s.ac_branch = k.ac_branch AND s.segment IS NOT DISTINCT FROM k.segment) AS prvout,
  b.monthly_budget, b.ashad_end_actual, b.ashad_end_noof
FROM keys k LEFT JOIN budgets b ON b.ac_branch = k.ac_branch AND b.segment IS NOT DISTINCT FROM k.segment
