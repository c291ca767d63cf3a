-- Accounts opened in the campaign against target.
SELECT upper(trim(branch)) AS ac_branch, grp AS account_type, count_now AS noof_acc_opened,
  target AS acc_target, points AS total_points, remaining_days
FROM budget_marts WHERE mart = 'CAMPAIGN'
