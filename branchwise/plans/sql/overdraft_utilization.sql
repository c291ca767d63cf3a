-- Overdraft limits, outstanding and utilisation per branch over the recent snapshots.
WITH s AS (
  SELECT upper(trim(tbranch)) AS ac_branch, CAST(sum(limit_amt) AS DECIMAL(28,2)) AS total_limit,
    CAST(sum(outstanding_amt) AS DECIMAL(28,2)) AS outstanding
  FROM loan_snapshots
  WHERE bank_date >= {as_of} - INTERVAL 2 DAY AND upper(trim(tbranch)) <> 'BNK'
    AND upper(trim(limit_ref_group)) = '100'
  GROUP BY 1
), u AS (SELECT *, CAST(total_limit - outstanding AS DECIMAL(29,2)) AS unutilise FROM s)
SELECT ac_branch, total_limit, outstanding, unutilise,
  CASE WHEN total_limit = 0 OR outstanding IS NULL THEN NULL ELSE
    format('{:,.2f}', CAST(sign(outstanding) * sign(total_limit)
      * ((CAST(abs(outstanding) * 100 AS HUGEINT) * 20000 // CAST(abs(total_limit) * 100 AS HUGEINT) + 1) // 2)
      AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) || ' %' END AS utilise_percent,
  CASE WHEN total_limit = 0 OR unutilise IS NULL THEN NULL ELSE
    format('{:,.2f}', CAST(sign(unutilise) * sign(total_limit)
      * ((CAST(abs(unutilise) * 100 AS HUGEINT) * 20000 // CAST(abs(total_limit) * 100 AS HUGEINT) + 1) // 2)
      AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) || ' %' END AS unutilise_percent
FROM u
