-- Open accounts per branch and group by activity and KYC flag.
SELECT upper(trim(ac_branch)) AS ac_branch, categ_name AS grp,
  count(*) FILTER (WHERE upper(trim(inactive)) = 'N') AS active_account,
  count(*) FILTER (WHERE upper(trim(inactive)) = 'Y') AS inactive_account,
  count(*) FILTER (WHERE (upper(trim(kyc_updated)) = 'Y') IS NOT TRUE) AS kyc_not_updated,
  count(*) FILTER (WHERE upper(trim(kyc_updated)) = 'Y') AS kyc_updated
FROM account_live WHERE closed_date IS NULL
GROUP BY 1, 2
