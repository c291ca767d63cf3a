-- Each recipient's addresses, trimmed, empties dropped, in order, and the header line they make.
WITH r AS {sql:recipient_directory},
a AS (SELECT branch_code, branch_managers,
        list_filter(list_transform(string_split(coalesce(email, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS addresses
      FROM r)
SELECT branch_code, branch_managers, addresses, array_to_string(addresses, ', ') AS to_header FROM a
