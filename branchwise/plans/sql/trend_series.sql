-- Both trends as ordered points per branch, in millions, with date and value labels.
WITH t AS (
  SELECT ac_branch, 1 AS trend_no, bank_date, balance FROM {sql:deposit_trend}
  UNION ALL
  SELECT ac_branch, 2 AS trend_no, bank_date, balance FROM {sql:loan_trend}
), m AS (
  SELECT ac_branch, trend_no, bank_date, balance,
    CAST(balance * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,8)) AS balance_m
  FROM t
)
SELECT ac_branch, CAST(trend_no AS INTEGER) AS trend_no,
  CAST(row_number() OVER (PARTITION BY ac_branch, trend_no ORDER BY bank_date) AS INTEGER) AS point_no,
  bank_date, balance_m,
  CASE WHEN balance IS NULL THEN NULL ELSE strftime(bank_date, '%b %d') END AS date_label,
  CASE WHEN balance IS NULL THEN NULL
       WHEN round(balance_m, 1) = 0 THEN '0.0M'
       ELSE format('{:,.1f}', round(balance_m, 1)) || 'M' END AS value_label
FROM m
