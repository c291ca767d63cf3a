-- Rows read per source table, repeats included, with its number of declared columns.
SELECT 'branch_directory' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM branch_directory
UNION ALL
SELECT 'manager_directory' AS table_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count FROM manager_directory
UNION ALL
SELECT 'transfer_types' AS table_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count FROM transfer_types
UNION ALL
SELECT 'atm_terminals' AS table_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count FROM atm_terminals
UNION ALL
SELECT 'remit_accounts' AS table_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count FROM remit_accounts
UNION ALL
SELECT 'budget_marts' AS table_name, count(*) AS row_count, CAST(19 AS INTEGER) AS column_count FROM budget_marts
UNION ALL
SELECT 'customer_live' AS table_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM customer_live
UNION ALL
SELECT 'account_live' AS table_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count FROM account_live
UNION ALL
SELECT 'fund_transfers' AS table_name, count(*) AS row_count, CAST(18 AS INTEGER) AS column_count FROM fund_transfers
UNION ALL
SELECT 'loan_snapshots' AS table_name, count(*) AS row_count, CAST(17 AS INTEGER) AS column_count FROM loan_snapshots
UNION ALL
SELECT 'gl_balances' AS table_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count FROM gl_balances
UNION ALL
SELECT 'deal_book' AS table_name, count(*) AS row_count, CAST(27 AS INTEGER) AS column_count FROM deal_book
