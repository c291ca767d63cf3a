-- Customers with a deposit, loan, credit, acceptance, guarantee or account that needs a call.
WITH due AS (
  SELECT ac_branch, custno AS customer, 'deposits' AS reason, mmid AS item, mat_date AS due_date FROM {sql:fixed_deposits_maturing}
  UNION ALL SELECT ac_branch, customer, 'loans', contract, limit_expirty FROM {sql:loans_expiring}
  UNION ALL SELECT ac_branch, cust_no, 'credits', id, lc_expiry_date FROM {sql:letters_of_credit_expired}
  UNION ALL SELECT ac_branch, cust_no, 'acceptances', id, expiry_date FROM {sql:acceptances_maturing}
  UNION ALL SELECT ac_branch, cust_no, 'guarantees', id, expiry_date FROM {sql:guarantees_expired}
  UNION ALL SELECT ac_branch, customer, 'overdrawn', account, NULL FROM {sql:overdrawn_accounts}
),
calls AS (
  SELECT ac_branch, customer,
    count(DISTINCT item) FILTER (reason = 'deposits') AS deposits, count(DISTINCT item) FILTER (reason = 'loans') AS loans,
    count(DISTINCT item) FILTER (reason = 'credits') AS credits, count(DISTINCT item) FILTER (reason = 'acceptances') AS acceptances,
    count(DISTINCT item) FILTER (reason = 'guarantees') AS guarantees, count(DISTINCT item) FILTER (reason = 'overdrawn') AS overdrawn,
    min(due_date) AS first_date
  FROM due GROUP BY 1, 2
)
SELECT k.ac_branch, k.customer, c.name, c.mobile, k.* EXCLUDE (ac_branch, customer) FROM calls k LEFT JOIN customer_live c ON c.customer = k.customer
