-- Active mobile-channel enrolments of the recent days per full enrolment code and status.
SELECT left(upper(trim(channel_branch_code)), 3) AS ac_branch, upper(trim(channel_branch_code)) AS branch_code,
  channel_status AS status, channel_active AS active, count(*) AS noof
FROM customer_live
WHERE upper(trim(channel_active)) = 'Y'
  AND CAST(CAST(channel_created AS DATE) AS TIMESTAMP) >= {as_of} - INTERVAL 2 DAY
GROUP BY 2, channel_status, channel_active
