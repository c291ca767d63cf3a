-- Daily loan outstanding per branch over fifteen days, outside head-office segments.
SELECT upper(trim(tbranch)) AS ac_branch, bank_date, CAST(sum(outstanding_amt) AS DECIMAL(28,2)) AS balance
FROM loan_snapshots
WHERE bank_date >= {as_of} - INTERVAL 15 DAY AND segment IS NOT NULL AND NOT contains(upper(segment), 'HO')
GROUP BY 1, 2
