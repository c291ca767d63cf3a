-- Accounts with a negative balance.
SELECT upper(trim(ac_branch)) AS ac_branch, account, customer, name, categ_name AS acc_type,
  amount AS current_bal, prev_amount AS previous_bal
FROM account_live WHERE amount < 0
