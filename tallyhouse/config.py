"""Source feed codes and default job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Ledger comments that identify the entry types used in reports. Matching is exact and case-sensitive.
RECHARGE = "Wallet Recharge by E-Collection"
RECHARGE_REVERSAL = "Wallet Recharge by E-Collection Reversal"
LOAN = "Happy loan disbursement amount"
LOAN_REVERSAL = "HAPPY LOAN DISBURSEMENT AMOUNT MANUAL REVERSAL"
KNOWN_COMMENTS = (RECHARGE, RECHARGE_REVERSAL, LOAN, LOAN_REVERSAL)
RECONCILED_COMMENTS = (RECHARGE, LOAN_REVERSAL)

# Statuses and transfer types of the collection gateway.
CREDITED = "CREDITED"
GATEWAY_STATUSES = (CREDITED, "PENDING", "FAILED", "RETURNED")
TRANSFER_TYPES = ("IMPS", "NEFT", "RTGS", "UPI")

# The bank's credit/debit flags and its placeholder for an unknown payer mobile number.
CREDIT = "C"
DEBIT = "D"
UNKNOWN_MOBILE = "0000000000"

# The virtual account that wallet top-ups are paid into.
WALLET_ACCOUNT = "100000001"

# The subfolder of each daily folder that the bank delivers statements to.
STATEMENT_FOLDER = "EmailReports/Account Statement"

# A day's data is due for the morning run at 06:00 on the next day.
MORNING_RUN_OFFSET = timedelta(days=1, hours=6)

# Defaults for the jobs' date parameters.
BUSINESS_DATE = date(2022, 8, 7)
PERIOD_START = date(2022, 7, 18)
PERIOD_END = date(2022, 8, 14)
TRAINING_CUTOFF = date(2022, 8, 8)


@dataclass(frozen=True)
class ReportSettings:
    """Configuration for the daily reports.

    Attributes:
        virtual_account: Load only this account's statement records into the statement log.
        date_format: The date pattern used in the statement files, if it is not 'yyyy-MM-dd'.
        bank_label: The aggregator name shown in the limit report.
        debits_per_day: Aggregate debits in the statement summary by day instead of by timestamp.
        complete_days_only: Omit the tracker row for a day without recharges or loans, or without one of the
            four transfer types. When false, every day with any activity gets a row.
        bank_credit_date: For a single-day tracker, sum the statement log's credits with this transaction date
            instead of the business date, e.g. when the bank delivers a statement in another day's file.
        statement_folder: Read only the statement files in this subfolder of the daily folder.
        bank_account: Read only this bank account's statement file.
        require_statement: Fail before modifying any table if the day's statement is missing.
    """

    virtual_account: str = WALLET_ACCOUNT
    date_format: str | None = None
    bank_label: str = "Partner bank"
    debits_per_day: bool = False
    complete_days_only: bool = True
    bank_credit_date: date | None = None
    statement_folder: str | None = None
    bank_account: str | None = None
    require_statement: bool = False


DEFAULT_SETTINGS = ReportSettings()
