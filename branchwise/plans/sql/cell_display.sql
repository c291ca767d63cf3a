-- Every numeric budget mart figure (the display order sn excepted) as a report cell shows it:
-- NULL as 0, whole values with separators and no decimals, others rounded half up to two decimals.
WITH long AS (
  SELECT m.mart, upper(trim(m.branch)) AS ac_branch, m.grp, f.field,
    CASE f.field
    WHEN 'actual' THEN CAST(m.actual AS DECIMAL(38,6))
    WHEN 'previous' THEN CAST(m.previous AS DECIMAL(38,6))
    WHEN 'ashad_end_actual' THEN CAST(m.ashad_end_actual AS DECIMAL(38,6))
    WHEN 'budget' THEN CAST(m.budget AS DECIMAL(38,6))
    WHEN 'variance' THEN CAST(m.variance AS DECIMAL(38,6))
    WHEN 'limit_amt' THEN CAST(m.limit_amt AS DECIMAL(38,6))
    WHEN 'weekly_growth' THEN CAST(m.weekly_growth AS DECIMAL(38,6))
    WHEN 'monthly_growth' THEN CAST(m.monthly_growth AS DECIMAL(38,6))
    WHEN 'count_now' THEN CAST(m.count_now AS DECIMAL(38,6))
    WHEN 'count_prev' THEN CAST(m.count_prev AS DECIMAL(38,6))
    WHEN 'count_ashad' THEN CAST(m.count_ashad AS DECIMAL(38,6))
    WHEN 'target' THEN CAST(m.target AS DECIMAL(38,6))
    WHEN 'points' THEN CAST(m.points AS DECIMAL(38,6))
    WHEN 'remaining_days' THEN CAST(m.remaining_days AS DECIMAL(38,6))
    END AS value
  FROM budget_marts m, (VALUES ('actual'), ('previous'), ('ashad_end_actual'), ('budget'), ('variance'), ('limit_amt'), ('weekly_growth'), ('monthly_growth'), ('count_now'), ('count_prev'), ('count_ashad'), ('target'), ('points'), ('remaining_days')) AS f(field)
)
SELECT mart, ac_branch, grp, field,
  CASE WHEN value IS NULL THEN '0'
       WHEN value = floor(value) THEN format('{:,}', CAST(value AS HUGEINT))
       WHEN round(value, 2) = 0 THEN '0.00'
       ELSE format('{:,.2f}', round(value, 2)) END AS shown
FROM long
