"""The daily report list: every report's key, position, title and display order.

A report is a function ``(tables, as_of) -> DataFrame`` returning ``ac_branch`` and its
columns for every branch at once.  Its ``ordinal`` places its section in the branch
document (trends come last, as section 999).  ``order_by`` lists the columns that
order its rows within a branch; the other shown columns follow as tie-breakers, so
the order is total.  Reports with ``totals`` get a total row per branch.

To add a report, write its function and append a ``ReportSpec``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from inspect import Parameter, signature

from pyspark.sql import DataFrame

from branchwise.plans import accounts, deals, ledger, loans, marts, transfers

Report = Callable[[Mapping[str, DataFrame], datetime], DataFrame]

TREND_ORDINAL = 999


@dataclass(frozen=True)
class ReportSpec:
    key: str
    ordinal: int
    title: str
    build: Report
    order_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = field(default=())
    totals: bool = False

    @property
    def dated(self) -> bool:
        """Whether the report depends on the run clock: its function then requires ``as_of``."""
        return signature(self.build).parameters["as_of"].default is Parameter.empty


REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("deposit_budget_variance", 1, "Deposits against budget", marts.deposit_budget_variance, totals=True),
    ReportSpec("loan_budget_variance", 2, "Loans against budget", marts.loan_budget_variance, totals=True),
    ReportSpec("ratio_vs_budget", 3, "Ratios against budget (%)", marts.ratio_vs_budget),
    ReportSpec("account_campaign_progress", 4, "Account campaign progress", marts.account_campaign_progress),
    ReportSpec("net_interest_income", 5, "Net interest income", marts.net_interest_income,
               order_by=("sn",), hidden=("sn",)),
    ReportSpec("overdraft_utilization", 6, "Overdraft utilisation", loans.overdraft_utilization),
    ReportSpec("loans_settled", 7, "Loans settled", loans.loans_settled, totals=True),
    ReportSpec("loans_disbursed", 8, "Loans disbursed", loans.loans_disbursed, totals=True),
    ReportSpec("income_vs_budget", 9, "Income against budget", marts.income_vs_budget),
    ReportSpec("expenses_vs_budget", 10, "Expenses against budget", marts.expenses_vs_budget),
    ReportSpec("activity_vs_budget", 11, "Digital activity against budget", marts.activity_vs_budget, totals=True),
    ReportSpec("cash_position", 12, "Cash position", ledger.cash_position, totals=True),
    ReportSpec("large_debit_movements", 13, "Deposit debits of one million and above",
               accounts.large_debit_movements, order_by=("dr_cr_movement", "account")),
    ReportSpec("large_credit_movements", 14, "Deposit credits of one million and above",
               accounts.large_credit_movements, order_by=("dr_cr_movement", "account")),
    ReportSpec("unmapped_gl_balances", 15, "Balances on the unmapped ledger line",
               ledger.unmapped_gl_balances),
    ReportSpec("teller_transactions", 16, "Teller transactions", transfers.teller_transactions, totals=True),
    ReportSpec("fund_transfers_by_type", 17, "Fund transfers by type", transfers.fund_transfers_by_type),
    ReportSpec("large_inward_clearing", 18, "Inward clearing of one million and above",
               transfers.large_inward_clearing),
    ReportSpec("channel_enrollments", 19, "Mobile channel enrolments", transfers.channel_enrollments),
    ReportSpec("remittance_transactions", 20, "Remittance transactions", transfers.remittance_transactions, totals=True),
    ReportSpec("accounts_opened", 21, "Accounts opened", accounts.accounts_opened, totals=True),
    ReportSpec("fixed_deposits_opened", 22, "Term deposits opened", deals.fixed_deposits_opened),
    ReportSpec("fixed_deposits_maturing", 23, "Term deposits maturing within ten days",
               deals.fixed_deposits_maturing, order_by=("mat_date", "mmid")),
    ReportSpec("account_kyc_status", 24, "Account and KYC status", accounts.account_kyc_status, totals=True),
    ReportSpec("accounts_closed", 25, "Accounts closed", accounts.accounts_closed),
    ReportSpec("atm_transactions", 26, "ATM transactions", transfers.atm_transactions, totals=True),
    ReportSpec("loans_expiring", 27, "Loan limits expiring this week", loans.loans_expiring,
               order_by=("limit_expirty", "contract")),
    ReportSpec("letters_of_credit_expired", 28, "Expired letters of credit", deals.letters_of_credit_expired),
    ReportSpec("acceptances_maturing", 29, "Acceptances maturing this week", deals.acceptances_maturing),
    ReportSpec("guarantees_expired", 30, "Expired guarantees", deals.guarantees_expired),
    ReportSpec("loans_closed", 31, "Loans closed", loans.loans_closed,
               order_by=("closed_date", "segment_desc")),
    ReportSpec("deposit_product_movement", 32, "Deposit product movement", ledger.deposit_product_movement, totals=True),
    ReportSpec("gl_difference", 33, "Ledger difference", ledger.gl_difference),
    ReportSpec("atm_cash_status", 34, "ATM cash status", accounts.atm_cash_status),
    ReportSpec("overdrawn_accounts", 35, "Overdrawn accounts", accounts.overdrawn_accounts,
               order_by=("acc_type", "account")),
    ReportSpec("pl_transactions", 36, "Transactions by channel and narrative", transfers.pl_transactions,
               order_by=("txn_mode", "bank_date", "txn_type")),
)

# The two balance trends, charted together as the document's last section.
TRENDS: tuple[ReportSpec, ...] = (
    ReportSpec("deposit_trend", TREND_ORDINAL, "Deposit balance trend", ledger.deposit_trend,
               order_by=("bank_date",)),
    ReportSpec("loan_trend", TREND_ORDINAL, "Loan outstanding trend", loans.loan_trend,
               order_by=("bank_date",)),
)
TREND_SECTION_TITLE = "Balance trends, in millions"

BY_KEY: dict[str, ReportSpec] = {spec.key: spec for spec in REPORTS + TRENDS}
