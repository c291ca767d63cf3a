-- ATM cash account balances without the system record accounts.
SELECT upper(trim(ac_branch)) AS ac_branch, account, name AS account_name, amount AS outstanding_balance
FROM account_live
WHERE upper(trim(category)) = '10103' AND amount IS NOT NULL AND NOT starts_with(upper(name), 'RECORD.AUTOMATICA')
