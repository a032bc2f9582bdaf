"""Detect transfers whose retailer in the ledger or bank feed differs from the one in the gateway feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.config import RECHARGE
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.registers.wallet_owners import CURRENT_OWNERS_SQL, get_current_owners
from tallyhouse.sources.feeds import (
    bank_credits,
    credited,
    select_distinct_non_null,
    filter_entries_by_comment,
    read_bank,
    read_clients,
    read_gateway,
    read_ledger,
)

_TRANSFER_COLUMNS = ("request_id", "transfer_unique_no", "client_id")


def find_beneficiary_mismatches(
    gateway: DataFrame, ledger: DataFrame, clients: DataFrame, bank: DataFrame
) -> DataFrame:
    """Return one row per credited transfer, `source` and mismatched retailer. Wallets map to their current owners."""
    transfers = select_distinct_non_null(credited(gateway), *_TRANSFER_COLUMNS)
    recharges = filter_entries_by_comment(ledger, RECHARGE).select(
        "unique_identification_no", "retailer_wallet_id"
    )
    recharges_with_owner = skew_join(
        recharges, get_current_owners(clients), ["retailer_wallet_id"]
    )

    def find_mismatches(
        source: str, join_key: str, beneficiaries: DataFrame
    ) -> DataFrame:
        mismatches = skew_join(
            transfers, beneficiaries.toDF(join_key, "other_id"), [join_key]
        ).where("other_id <> client_id")
        return mismatches.select(
            *_TRANSFER_COLUMNS, lit(source).alias("source"), "other_id"
        )

    return union_by_name(
        find_mismatches(
            "BANK",
            "transfer_unique_no",
            select_distinct_non_null(bank_credits(bank), "rrn_num", "aggent_id"),
        ),
        find_mismatches(
            "LEDGER",
            "request_id",
            select_distinct_non_null(
                recharges_with_owner, "unique_identification_no", "retailer_id"
            ),
        ),
    )


def beneficiary_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers for which the ledger or the bank records a different retailer than the gateway."""
    return find_beneficiary_mismatches(
        *(
            read(spark, data_dir)
            for read in (read_gateway, read_ledger, read_clients, read_bank)
        )
    )


BENEFICIARY_MISMATCH_SQL = f"""
WITH transfers AS (
    SELECT request_id, transfer_unique_no, client_id FROM ec_notify_request
    WHERE status = 'CREDITED' AND request_id IS NOT NULL AND transfer_unique_no IS NOT NULL)
SELECT t.*, 'BANK' AS source, aggent_id AS other_id
FROM transfers t JOIN ra_bank_statement ON rrn_num = transfer_unique_no AND drcr_flag = 'C' WHERE aggent_id <> client_id
UNION
SELECT t.*, 'LEDGER', retailer_id
FROM transfers t JOIN cme_wallet ON unique_identification_no = request_id AND comments = '{RECHARGE}'
JOIN ({CURRENT_OWNERS_SQL}) USING (retailer_wallet_id) WHERE retailer_id <> client_id"""
