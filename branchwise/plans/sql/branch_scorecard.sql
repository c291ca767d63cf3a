-- One row per branch: budget attainment in percent, rank within its region, and open risks.
WITH deposits AS (
  SELECT ac_branch, sum(yesterday_total) AS a, sum(budgeted_till_month) AS b FROM {sql:deposit_budget_variance}
  WHERE yesterday_total IS NOT NULL AND budgeted_till_month IS NOT NULL GROUP BY 1
),
credit AS (
  SELECT ac_branch, sum(yesterday_outs) AS a, sum(budgeted_os_till_month) AS b FROM {sql:loan_budget_variance}
  WHERE yesterday_outs IS NOT NULL AND budgeted_os_till_month IS NOT NULL GROUP BY 1
),
shares AS (
  SELECT 'deposit' AS kind, * FROM deposits UNION ALL SELECT 'loan', * FROM credit
),
exact AS (
  SELECT kind, ac_branch, CAST(sign(a) * sign(b) * ((CAST(abs(a) * 1000000 AS HUGEINT) * 20000 // CAST(abs(b) * 1000000 AS HUGEINT) + 1) // 2)
    AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS share
  FROM shares WHERE b <> 0
),
overdrawn AS (SELECT ac_branch, count(*) AS n, sum(current_bal) AS total FROM {sql:overdrawn_accounts} GROUP BY 1),
credits AS (SELECT ac_branch, count(*) AS n FROM {sql:letters_of_credit_expired} GROUP BY 1),
guarantees AS (SELECT ac_branch, count(*) AS n FROM {sql:guarantees_expired} GROUP BY 1),
scored AS (
  SELECT b.mnemonic AS ac_branch, b.region, d.share AS deposit_pct, l.share AS loan_pct, coalesce(o.n, 0) AS overdrawn_noof,
    coalesce(o.total, 0) AS overdrawn_total, coalesce(c.n, 0) AS expired_credits, coalesce(g.n, 0) AS expired_guarantees, f.gl_difference
  FROM branch_directory b
  LEFT JOIN exact d ON d.kind = 'deposit' AND d.ac_branch = upper(trim(b.mnemonic))
  LEFT JOIN exact l ON l.kind = 'loan' AND l.ac_branch = upper(trim(b.mnemonic))
  LEFT JOIN overdrawn o ON o.ac_branch = upper(trim(b.mnemonic))
  LEFT JOIN credits c ON c.ac_branch = upper(trim(b.mnemonic))
  LEFT JOIN guarantees g ON g.ac_branch = upper(trim(b.mnemonic))
  LEFT JOIN {sql:gl_difference} f ON f.ac_branch = upper(trim(b.mnemonic))
)
SELECT ac_branch, region, deposit_pct, loan_pct,
  CASE WHEN deposit_pct IS NOT NULL THEN 1 + (SELECT count(*) FROM scored o WHERE o.region IS NOT DISTINCT FROM s.region AND o.deposit_pct > s.deposit_pct) END AS deposit_rank,
  overdrawn_noof, overdrawn_total, expired_credits, expired_guarantees, gl_difference
FROM scored s
