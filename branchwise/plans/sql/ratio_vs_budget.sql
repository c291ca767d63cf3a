-- Monthly ratio lines as percentages.
SELECT upper(trim(branch)) AS ac_branch, grp AS particulars,
  CAST(actual * 100 AS DECIMAL(29,6)) AS actual, CAST(variance * 100 AS DECIMAL(29,6)) AS variance,
  CAST(budget * 100 AS DECIMAL(29,6)) AS budget, CAST(ashad_end_actual * 100 AS DECIMAL(29,6)) AS ashad
FROM budget_marts WHERE mart = 'MONTHLY' AND lower(rtrim(total_desc)) = 'ratio'
