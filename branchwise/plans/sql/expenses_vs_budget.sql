-- Monthly expense lines against budget.
SELECT upper(trim(branch)) AS ac_branch, total_desc AS particulars, grp, actual, variance, budget,
  ashad_end_actual AS ashad
FROM budget_marts WHERE mart = 'MONTHLY'
  AND lower(rtrim(total_desc)) IN ('interest expenses_deposits', 'expenses')
