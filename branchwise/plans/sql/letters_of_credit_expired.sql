-- Letters of credit two or more days past their system expiry, outside the head office.
SELECT upper(trim(branch)) AS ac_branch, deal_id AS id, lc_no, cust_no, cust_name, benef,
  open_date AS issue_date, system_exp AS lc_expiry_date, mat_date AS system_exp_date,
  close_date AS history_exp_date, ccy, amount AS lc_amount, liab_amount AS lc_liab_amount
FROM deal_book
WHERE upper(trim(kind)) = 'LC' AND bank_date >= {as_of} - INTERVAL 2 DAY
  AND system_exp <= {as_of} - INTERVAL 2 DAY AND upper(trim(branch)) <> 'KTM'
