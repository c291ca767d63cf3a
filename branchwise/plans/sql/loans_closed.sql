-- Loans closed in the last two days outside the head office.
SELECT upper(trim(tbranch)) AS ac_branch, segment AS segment_desc, contract, bank_date, name, rate, category,
  open_date, outstanding_amt AS total_outstanding, closed_date
FROM loan_snapshots
WHERE closed_date >= {as_of} - INTERVAL 2 DAY AND upper(trim(tbranch)) <> 'KTM'
