-- Detail rows per report (and trend) and branch; a report row without a branch counts under '0'.
SELECT 'deposit_budget_variance' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:deposit_budget_variance} GROUP BY 2
UNION ALL
SELECT 'loan_budget_variance' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loan_budget_variance} GROUP BY 2
UNION ALL
SELECT 'ratio_vs_budget' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:ratio_vs_budget} GROUP BY 2
UNION ALL
SELECT 'account_campaign_progress' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:account_campaign_progress} GROUP BY 2
UNION ALL
SELECT 'net_interest_income' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:net_interest_income} GROUP BY 2
UNION ALL
SELECT 'overdraft_utilization' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:overdraft_utilization} GROUP BY 2
UNION ALL
SELECT 'loans_settled' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loans_settled} GROUP BY 2
UNION ALL
SELECT 'loans_disbursed' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loans_disbursed} GROUP BY 2
UNION ALL
SELECT 'income_vs_budget' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:income_vs_budget} GROUP BY 2
UNION ALL
SELECT 'expenses_vs_budget' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:expenses_vs_budget} GROUP BY 2
UNION ALL
SELECT 'activity_vs_budget' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:activity_vs_budget} GROUP BY 2
UNION ALL
SELECT 'cash_position' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:cash_position} GROUP BY 2
UNION ALL
SELECT 'large_debit_movements' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:large_debit_movements} GROUP BY 2
UNION ALL
SELECT 'large_credit_movements' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:large_credit_movements} GROUP BY 2
UNION ALL
SELECT 'unmapped_gl_balances' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:unmapped_gl_balances} GROUP BY 2
UNION ALL
SELECT 'teller_transactions' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:teller_transactions} GROUP BY 2
UNION ALL
SELECT 'fund_transfers_by_type' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:fund_transfers_by_type} GROUP BY 2
UNION ALL
SELECT 'large_inward_clearing' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:large_inward_clearing} GROUP BY 2
UNION ALL
SELECT 'channel_enrollments' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:channel_enrollments} GROUP BY 2
UNION ALL
SELECT 'remittance_transactions' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:remittance_transactions} GROUP BY 2
UNION ALL
SELECT 'accounts_opened' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:accounts_opened} GROUP BY 2
UNION ALL
SELECT 'fixed_deposits_opened' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:fixed_deposits_opened} GROUP BY 2
UNION ALL
SELECT 'fixed_deposits_maturing' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:fixed_deposits_maturing} GROUP BY 2
UNION ALL
SELECT 'account_kyc_status' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:account_kyc_status} GROUP BY 2
UNION ALL
SELECT 'accounts_closed' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:accounts_closed} GROUP BY 2
UNION ALL
SELECT 'atm_transactions' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:atm_transactions} GROUP BY 2
UNION ALL
SELECT 'loans_expiring' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loans_expiring} GROUP BY 2
UNION ALL
SELECT 'letters_of_credit_expired' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:letters_of_credit_expired} GROUP BY 2
UNION ALL
SELECT 'acceptances_maturing' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:acceptances_maturing} GROUP BY 2
UNION ALL
SELECT 'guarantees_expired' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:guarantees_expired} GROUP BY 2
UNION ALL
SELECT 'loans_closed' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loans_closed} GROUP BY 2
UNION ALL
SELECT 'deposit_product_movement' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:deposit_product_movement} GROUP BY 2
UNION ALL
SELECT 'gl_difference' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:gl_difference} GROUP BY 2
UNION ALL
SELECT 'atm_cash_status' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:atm_cash_status} GROUP BY 2
UNION ALL
SELECT 'overdrawn_accounts' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:overdrawn_accounts} GROUP BY 2
UNION ALL
SELECT 'pl_transactions' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:pl_transactions} GROUP BY 2
UNION ALL
SELECT 'deposit_trend' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:deposit_trend} GROUP BY 2
UNION ALL
SELECT 'loan_trend' AS report, coalesce(ac_branch, '0') AS ac_branch, count(*) AS rows FROM {sql:loan_trend} GROUP BY 2
