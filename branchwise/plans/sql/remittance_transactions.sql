-- Recent remittance debits, credits and counts per branch and known partner.
SELECT upper(trim(f.tbranch)) AS ac_branch, r.remittance_account_name AS grp,
  CAST(sum(f.debited_amt) AS DECIMAL(28,2)) AS dr_amount, CAST(sum(f.credited_amt) AS DECIMAL(28,2)) AS cr_amount,
  count(*) AS noof
FROM fund_transfers f JOIN remit_accounts r ON upper(trim(f.remit_account)) = upper(trim(r.account_number))
WHERE upper(trim(f.channel)) = 'REMIT'
  AND CAST(CAST(f.bank_date AS DATE) AS TIMESTAMP) >= {as_of} - INTERVAL 2 DAY
GROUP BY 1, r.remittance_account_name
