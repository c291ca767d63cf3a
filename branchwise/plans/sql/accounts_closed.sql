-- Accounts closed in the last two days.
SELECT upper(trim(ac_branch)) AS ac_branch, account AS closed_account, amount AS total_amount,
  settlement_account, closed_reason, closed_date AS bank_date
FROM account_live WHERE closed_date >= {as_of} - INTERVAL 2 DAY
