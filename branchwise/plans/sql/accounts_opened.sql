-- Accounts opened in the last two days per branch, category and snapshot date.
SELECT upper(trim(ac_branch)) AS ac_branch, categ_name AS grp, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
  count(*) AS noof, bank_date
FROM account_live WHERE open_date >= {as_of} - INTERVAL 2 DAY
GROUP BY 1, 2, bank_date
