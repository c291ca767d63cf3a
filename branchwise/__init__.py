"""Daily branch reporting on Spark.

From a bank's account, loan, ledger, transfer and deal tables this package computes
the daily branch reports (budget variances, large movements, transaction summaries,
maturity and expiry lists, ledger checks, balance trends), splits every report by
branch with totals and row numbers, renders per-branch HTML sections and documents,
and writes an outbox with one message per branch manager.  Every step is a DataFrame
job over all branches at once.
"""
