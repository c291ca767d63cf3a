-- Balances that rose by at least one million since the previous day.
SELECT upper(trim(ac_branch)) AS ac_branch, account, name, categ_name, amount AS balance,
  amount - prev_amount AS dr_cr_movement, bank_date
FROM account_live WHERE amount - prev_amount >= 1000000
