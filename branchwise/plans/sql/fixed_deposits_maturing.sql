-- Term deposits maturing within ten days or already matured, not liquidated, with mobile.
SELECT upper(trim(d.branch)) AS ac_branch, d.deal_id AS mmid, d.cust_no AS custno, c.name, d.category,
  d.amount AS amountpr, d.open_date, d.mat_date, d.rate, d.int_amount, d.tax_amount, d.cust_ref,
  d.ccy AS currency, c.mobile, d.bank_date
FROM deal_book d JOIN customer_live c ON d.cust_no = c.customer
WHERE upper(trim(d.kind)) = 'MM' AND d.bank_date >= {as_of} - INTERVAL 2 DAY
  AND d.mat_date <= {as_of} + INTERVAL 10 DAY AND upper(trim(d.status)) <> 'LIQ'
