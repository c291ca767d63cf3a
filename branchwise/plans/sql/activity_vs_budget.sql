-- Digital activity against the cumulative budget; integer casts truncate toward zero.
SELECT upper(trim(branch)) AS ac_branch, grp, weekly_growth, monthly_growth,
  actual - ashad_end_actual AS growth_frm_ashad, CAST(trunc(variance) AS INTEGER) AS budget_variance,
  actual AS total_actual, ashad_end_actual, CAST(trunc(budget) AS INTEGER) AS monthly_cumulative_budget
FROM budget_marts WHERE mart = 'ACTIVITY'
