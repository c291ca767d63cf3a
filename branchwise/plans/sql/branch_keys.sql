-- Every branch seen in a report or trend, whether the directory knows it and whether it has a recipient.
WITH k AS (SELECT DISTINCT ac_branch FROM {sql:report_row_counts}),
d AS (SELECT DISTINCT upper(trim(mnemonic)) AS ac_branch FROM branch_directory),
r AS (SELECT DISTINCT branch_code AS ac_branch FROM {sql:recipient_directory})
SELECT k.ac_branch, d.ac_branch IS NOT NULL AS in_directory, r.ac_branch IS NOT NULL AS has_manager
FROM k LEFT JOIN d ON k.ac_branch = d.ac_branch LEFT JOIN r ON k.ac_branch = r.ac_branch
