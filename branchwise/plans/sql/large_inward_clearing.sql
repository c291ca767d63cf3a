-- Recent inward clearing debits of one million and above, under the debited account's branch.
SELECT upper(trim(a.ac_branch)) AS ac_branch, f.clr_bank_code AS clearing_bank, f.ft_dr_acc_no AS debit_account,
  f.dr_cust_name, f.damount_amt AS debit_amount, f.dvalue_date, f.ftid AS txn_id, c.mobile, f.bank_date
FROM fund_transfers f
JOIN account_live a ON f.ft_dr_acc_no = a.account
LEFT JOIN customer_live c ON c.customer = a.customer
WHERE upper(trim(f.ft_txn_type)) = 'ACCL' AND f.bank_date >= {as_of} - INTERVAL 2 DAY
  AND f.damount_amt >= 1000000
