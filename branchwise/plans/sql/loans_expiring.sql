-- Loan limits expiring from tomorrow to a week ahead, except head-office officers' loans.
SELECT upper(trim(tbranch)) AS ac_branch, contract, bank_date, customer, name, open_date, category,
  limit_amt, outstanding_amt, limit_exp AS limit_expirty
FROM loan_snapshots
WHERE bank_date >= {as_of} - INTERVAL 2 DAY
  AND limit_exp >= {as_of} + INTERVAL 1 DAY AND limit_exp <= {as_of} + INTERVAL 7 DAY
  AND upper(trim(acc_officer_branch)) <> 'KTM'
