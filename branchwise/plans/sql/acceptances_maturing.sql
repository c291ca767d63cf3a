-- Distinct acceptances maturing from yesterday to a week ahead, outside the head office.
SELECT DISTINCT upper(trim(branch)) AS ac_branch, deal_id AS id, ccy, cust_no, draw_acc, cust_name, type,
  mat_date AS expiry_date, ref_no AS lc_no, prov_amt AS provision_amount, amount AS drawing_amount
FROM deal_book
WHERE upper(trim(kind)) = 'DR' AND upper(trim(type)) = 'AC'
  AND mat_date >= {as_of} - INTERVAL 1 DAY AND mat_date <= {as_of} + INTERVAL 7 DAY
  AND bank_date > {as_of} - INTERVAL 2 DAY AND upper(trim(branch)) <> 'KTM'
