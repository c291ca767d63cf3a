-- Deposit actual against budget per branch and deposit group.
-- pct: exact integer cents, rounded half up, then shown with separators and ' %'.
WITH m AS (
  SELECT upper(trim(branch)) AS ac_branch, grp, actual, previous, ashad_end_actual,
         budget + ashad_end_actual AS target, count_now, count_prev, count_ashad
  FROM budget_marts WHERE mart = 'DEPOSIT'
), v AS (SELECT *, actual - target AS budget_variance FROM m)
SELECT ac_branch, grp,
  actual AS yesterday_total, count_now AS yesterday_noof,
  actual - previous AS daily_growth, count_now - count_prev AS daily_growth_noof,
  actual - ashad_end_actual AS growth_from_ashad, count_now - count_ashad AS growth_noof_frm_ashad,
  budget_variance,
  CASE WHEN target = 0 OR target IS NULL OR budget_variance IS NULL THEN NULL ELSE
    format('{:,.2f}', CAST(sign(budget_variance) * sign(target)
      * ((CAST(abs(budget_variance) * 1000000 AS HUGEINT) * 20000 // CAST(abs(target) * 1000000 AS HUGEINT) + 1) // 2)
      AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) || ' %' END AS variance_pct_change,
  target AS budgeted_till_month, ashad_end_actual, count_ashad AS ashad_end_noof
FROM v
