-- Manager rows with a branch code and at least one non-empty address after splitting on commas.
SELECT upper(trim(branch_code)) AS branch_code, trim(branch_managers) AS branch_managers,
  split_part(trim(branch_managers), ' ', 1) AS firstname, email
FROM manager_directory
WHERE branch_code IS NOT NULL
  AND len(list_filter(list_transform(string_split(coalesce(email, ''), ','), lambda x: trim(x)), lambda x: x <> '')) > 0
