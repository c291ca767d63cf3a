-- Deposit variance burst by branch: numeric NULLs filled with 0, details numbered by group
-- (then by every other column), and a total row per branch summing every numeric column.
WITH v AS {sql:deposit_budget_variance},
f AS (
  SELECT coalesce(ac_branch, '0') AS ac_branch, grp,
    CAST(coalesce(yesterday_total, 0) AS DECIMAL(38,6)) AS yesterday_total,
    CAST(coalesce(yesterday_noof, 0) AS BIGINT) AS yesterday_noof,
    CAST(coalesce(daily_growth, 0) AS DECIMAL(38,6)) AS daily_growth,
    CAST(coalesce(daily_growth_noof, 0) AS BIGINT) AS daily_growth_noof,
    CAST(coalesce(growth_from_ashad, 0) AS DECIMAL(38,6)) AS growth_from_ashad,
    CAST(coalesce(growth_noof_frm_ashad, 0) AS BIGINT) AS growth_noof_frm_ashad,
    CAST(coalesce(budget_variance, 0) AS DECIMAL(38,6)) AS budget_variance,
    variance_pct_change,
    CAST(coalesce(budgeted_till_month, 0) AS DECIMAL(38,6)) AS budgeted_till_month,
    CAST(coalesce(ashad_end_actual, 0) AS DECIMAL(38,6)) AS ashad_end_actual,
    CAST(coalesce(ashad_end_noof, 0) AS BIGINT) AS ashad_end_noof
  FROM v
)
SELECT ac_branch,
  CAST(row_number() OVER (PARTITION BY ac_branch ORDER BY grp NULLS FIRST, yesterday_total, yesterday_noof,
    daily_growth, daily_growth_noof, growth_from_ashad, growth_noof_frm_ashad, budget_variance,
    variance_pct_change NULLS FIRST, budgeted_till_month, ashad_end_actual, ashad_end_noof) AS INTEGER) AS row_no,
  false AS is_total, grp, yesterday_total, yesterday_noof, daily_growth, daily_growth_noof, growth_from_ashad,
  growth_noof_frm_ashad, budget_variance, variance_pct_change, budgeted_till_month, ashad_end_actual, ashad_end_noof
FROM f
UNION ALL
SELECT ac_branch, CAST(count(*) + 1 AS INTEGER), true, 'Total',
  CAST(sum(yesterday_total) AS DECIMAL(38,6)), CAST(sum(yesterday_noof) AS BIGINT),
  CAST(sum(daily_growth) AS DECIMAL(38,6)), CAST(sum(daily_growth_noof) AS BIGINT),
  CAST(sum(growth_from_ashad) AS DECIMAL(38,6)), CAST(sum(growth_noof_frm_ashad) AS BIGINT),
  CAST(sum(budget_variance) AS DECIMAL(38,6)), NULL,
  CAST(sum(budgeted_till_month) AS DECIMAL(38,6)), CAST(sum(ashad_end_actual) AS DECIMAL(38,6)),
  CAST(sum(ashad_end_noof) AS BIGINT)
FROM f GROUP BY ac_branch
