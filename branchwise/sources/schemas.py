"""Declared schemas of the twelve source tables of the daily branch run.

Money is decimal(18,2); rates and mart figures decimal(18,6); business dates are
timestamps without a time zone.  Codes and identifiers are text unless they are
customer numbers, counts or display orders, which are bigint.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
FIGURE = DecimalType(18, 6)
TEXT = StringType()
WHEN = TimestampNTZType()
COUNT = LongType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BRANCH_DIRECTORY = _schema(
    ("mnemonic", TEXT), ("name", TEXT), ("region", TEXT), ("opened_on", WHEN),
)

MANAGER_DIRECTORY = _schema(
    ("branch_code", TEXT), ("branch_managers", TEXT), ("email", TEXT),
)

TRANSFER_TYPES = _schema(("txn_id", TEXT), ("txn_desc", TEXT))

ATM_TERMINALS = _schema(
    ("atm_terminal_id", TEXT), ("branch_short_code", TEXT), ("atm_name", TEXT),
)

REMIT_ACCOUNTS = _schema(("account_number", TEXT), ("remittance_account_name", TEXT))

BUDGET_MARTS = _schema(
    ("mart", TEXT), ("branch", TEXT), ("grp", TEXT), ("total_desc", TEXT), ("sn", COUNT),
    ("actual", FIGURE), ("previous", FIGURE), ("ashad_end_actual", FIGURE),
    ("budget", FIGURE), ("variance", FIGURE), ("limit_amt", FIGURE),
    ("weekly_growth", FIGURE), ("monthly_growth", FIGURE),
    ("count_now", COUNT), ("count_prev", COUNT), ("count_ashad", COUNT),
    ("target", COUNT), ("points", FIGURE), ("remaining_days", COUNT),
)

CUSTOMER_LIVE = _schema(
    ("customer", COUNT), ("name", TEXT), ("mobile", TEXT), ("home_branch", TEXT),
    ("created_date", WHEN), ("channel_branch_code", TEXT), ("channel_status", TEXT),
    ("channel_active", TEXT), ("channel_created", WHEN),
)

ACCOUNT_LIVE = _schema(
    ("account", TEXT), ("ac_branch", TEXT), ("customer", COUNT), ("name", TEXT),
    ("category", TEXT), ("categ_name", TEXT), ("amount", MONEY), ("prev_amount", MONEY),
    ("inactive", TEXT), ("kyc_updated", TEXT), ("open_date", WHEN), ("bank_date", WHEN),
    ("closed_date", WHEN), ("settlement_account", TEXT), ("closed_reason", TEXT),
)

FUND_TRANSFERS = _schema(
    ("ftid", TEXT), ("tbranch", TEXT), ("channel", TEXT), ("ft_txn_type", TEXT),
    ("tellid", TEXT), ("ft_termid", TEXT), ("remit_account", TEXT), ("clr_bank_code", TEXT),
    ("ft_dr_acc_no", TEXT), ("ft_cr_acc_no", TEXT), ("dr_cust_name", TEXT),
    ("debited_amt", MONEY), ("credited_amt", MONEY), ("damount_amt", MONEY),
    ("noof", COUNT), ("dvalue_date", WHEN), ("bank_date", WHEN), ("narrative", TEXT),
)

LOAN_SNAPSHOTS = _schema(
    ("contract", TEXT), ("bank_date", WHEN), ("tbranch", TEXT), ("customer", COUNT),
    ("name", TEXT), ("segment", TEXT), ("category", TEXT), ("cpgtype", TEXT),
    ("limit_ref_group", TEXT), ("limit_amt", MONEY), ("outstanding_amt", MONEY),
    ("rate", FIGURE), ("open_date", WHEN), ("limit_exp", WHEN), ("closed_date", WHEN),
    ("remarks", TEXT), ("acc_officer_branch", TEXT),
)

GL_BALANCES = _schema(
    ("comp", TEXT), ("bank_date", WHEN), ("gl_line", TEXT), ("line_name", TEXT),
    ("ccy", TEXT), ("mis_group_name", TEXT), ("lcy_open_bal", MONEY),
    ("lcy_close_bal", MONEY), ("drcr", MONEY), ("branch_name", TEXT),
)

DEAL_BOOK = _schema(
    ("deal_id", TEXT), ("kind", TEXT), ("branch", TEXT), ("cust_no", COUNT),
    ("cust_name", TEXT), ("category", TEXT), ("ccy", TEXT), ("status", TEXT),
    ("type", TEXT), ("ref_no", TEXT), ("lc_no", TEXT), ("benef", TEXT),
    ("draw_acc", TEXT), ("department", TEXT), ("md_limit", TEXT), ("cust_ref", TEXT),
    ("amount", MONEY), ("liab_amount", MONEY), ("prov_amt", MONEY), ("rate", FIGURE),
    ("int_amount", MONEY), ("tax_amount", MONEY), ("open_date", WHEN),
    ("mat_date", WHEN), ("system_exp", WHEN), ("close_date", WHEN), ("bank_date", WHEN),
)

# Every source of the daily run, in load order: reference lists first, then marts and feeds.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "branch_directory": BRANCH_DIRECTORY,
    "manager_directory": MANAGER_DIRECTORY,
    "transfer_types": TRANSFER_TYPES,
    "atm_terminals": ATM_TERMINALS,
    "remit_accounts": REMIT_ACCOUNTS,
    "budget_marts": BUDGET_MARTS,
    "customer_live": CUSTOMER_LIVE,
    "account_live": ACCOUNT_LIVE,
    "fund_transfers": FUND_TRANSFERS,
    "loan_snapshots": LOAN_SNAPSHOTS,
    "gl_balances": GL_BALANCES,
    "deal_book": DEAL_BOOK,
}
