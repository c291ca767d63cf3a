-- Live guarantees whose maturity day is yesterday or earlier, outside the head office.
SELECT upper(trim(branch)) AS ac_branch, deal_id AS id, cust_no, cust_name, amount, md_limit, ref_no,
  department, mat_date AS expiry_date, ccy, prov_amt, type
FROM deal_book
WHERE upper(trim(kind)) = 'MD' AND status IS NULL
  AND CAST(CAST(mat_date AS DATE) AS TIMESTAMP) <= {as_of} - INTERVAL 1 DAY
  AND bank_date >= {as_of} - INTERVAL 2 DAY AND upper(trim(branch)) <> 'KTM'
