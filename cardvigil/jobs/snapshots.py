"""Snapshot tables that let other jobs bootstrap without replaying a log."""

from pyspark.sql import DataFrame

from cardvigil.operators.cards import card_snapshot
from cardvigil.operators.directory import (
    decode_merchants,
    latest_merchants,
    merchant_versions,
)
from cardvigil.operators.messages import encode_records
from cardvigil.schemas import MERCHANT_FIELDS
from cardvigil.sources.store import publish

CARD_SNAPSHOT = "card_snapshot"
MERCHANT_SNAPSHOT = "merchant_snapshot"
MERCHANT_VERSIONS = "merchant_versions"


def snapshot_cards(payments_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the `card_snapshot` table from the payment history, and read it back."""
    return publish(target, {CARD_SNAPSHOT: card_snapshot(payments_df)}).read(
        CARD_SNAPSHOT
    )


def snapshot_merchants(changelog_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the compacted changelog with one keyed JSON message per current merchant, and read it back."""
    messages_df = encode_records(
        latest_merchants(decode_merchants(changelog_df)), "merchant_id", MERCHANT_FIELDS
    )
    return publish(target, {MERCHANT_SNAPSHOT: messages_df}).read(MERCHANT_SNAPSHOT)


def snapshot_merchant_versions(changelog_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the `merchant_versions` table from the changelog, and read it back."""
    return publish(
        target, {MERCHANT_VERSIONS: merchant_versions(decode_merchants(changelog_df))}
    ).read(MERCHANT_VERSIONS)
