-- Loan contracts reported as 'new' in the recent snapshots, outside head-office segments.
SELECT upper(trim(tbranch)) AS ac_branch, upper(trim(tbranch)) AS grp, contract, name AS cust_name, segment,
  cpgtype, open_date, bank_date, outstanding_amt AS total, remarks
FROM loan_snapshots
WHERE bank_date >= {as_of} - INTERVAL 2 DAY AND lower(trim(remarks)) = 'new'
  AND segment IS NOT NULL AND NOT contains(upper(segment), 'HO')
