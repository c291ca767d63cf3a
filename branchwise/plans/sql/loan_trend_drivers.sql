-- Each date of a branch's loan trend against the branch's previous date, contract by contract.
WITH kept AS (
  SELECT upper(trim(tbranch)) AS ac_branch, contract, bank_date, sum(coalesce(outstanding_amt, 0)) AS balance
  FROM loan_snapshots
  WHERE bank_date >= {as_of} - INTERVAL 15 DAY AND segment IS NOT NULL AND NOT contains(upper(segment), 'HO')
  GROUP BY ALL
),
dates AS (
  SELECT ac_branch, bank_date, lag(bank_date) OVER (PARTITION BY ac_branch ORDER BY bank_date) AS previous_date
  FROM (SELECT DISTINCT ac_branch, bank_date FROM kept)
),
step AS (
  SELECT d.*, n.balance AS now, p.balance AS before
  FROM dates d JOIN kept n USING (ac_branch, bank_date)
  LEFT JOIN kept p ON p.ac_branch = d.ac_branch AND p.bank_date = d.previous_date AND p.contract = n.contract
  UNION ALL
  SELECT d.*, NULL, p.balance
  FROM dates d JOIN kept p ON p.ac_branch = d.ac_branch AND p.bank_date = d.previous_date
  WHERE NOT EXISTS (SELECT 1 FROM kept n WHERE n.ac_branch = d.ac_branch AND n.bank_date = d.bank_date AND n.contract = p.contract)
)
SELECT ac_branch, bank_date, previous_date, coalesce(sum(before), 0) AS opening,
  coalesce(sum(now) FILTER (before IS NULL), 0) AS appeared, count(*) FILTER (before IS NULL) AS n_appeared,
  coalesce(sum(before) FILTER (now IS NULL), 0) AS dropped, count(*) FILTER (now IS NULL) AS n_dropped,
  coalesce(sum(now - before) FILTER (now > before), 0) AS raised, coalesce(sum(before - now) FILTER (now < before), 0) AS lowered,
  coalesce(sum(now), 0) AS closing
FROM step WHERE previous_date IS NOT NULL GROUP BY 1, 2, 3
