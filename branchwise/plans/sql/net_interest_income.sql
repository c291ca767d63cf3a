-- Net interest income lines with their display order.
SELECT upper(trim(branch)) AS ac_branch, total_desc AS particulars, sn, actual, variance, budget,
  ashad_end_actual AS ashad
FROM budget_marts WHERE mart = 'NII'
