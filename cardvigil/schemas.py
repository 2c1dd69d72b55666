"""Explicit input schemas. The library never uses schema inference."""

# The columns that identify a message's log position, and the sort key for arrival order.
LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_offset", "log_partition")

# Lineage columns that link an output row to its source message.
ORIGIN_COLUMNS = (*LOG_POSITION_COLUMNS, "record_ts")

# Transaction IDs are not unique across cards, so a composite key is required.
TRANSACTION_KEY = ("card_id", "tx_id")

MESSAGE_SCHEMA = "msg_key string, msg_value string, record_ts timestamp, log_partition int, log_offset bigint"
MESSAGE_COLUMNS = ("msg_key", "msg_value", "record_ts", *LOG_POSITION_COLUMNS)

PAYMENT_SCHEMA = """
    tx_id string, card_id string, merchant_id string, merchant_name string, category string,
    amount double, currency string, city string, lat double, lon double, status string,
    event_ts timestamp, record_ts timestamp, log_partition int, log_offset bigint
"""

FRAUD_REPORT_SCHEMA = "report_id bigint, card_id string, tx_id string, reported_ts timestamp, channel string"

TERMINAL_TICKET_SCHEMA = "ticket_id bigint, merchant_id string, symptom string, fault_from timestamp, fault_to timestamp"

ARCHIVE_LINE_SCHEMA = "file_name string, line_pos bigint, line_text string"

# The wire format: JSON fields of a transaction and of a merchant, and the accepted codes.
TRANSACTION_FIELDS = (
    "tx_id",
    "card_id",
    "merchant_id",
    "merchant_name",
    "category",
    "amount",
    "currency",
    "city",
    "lat",
    "lon",
    "status",
    "timestamp",
)
NUMERIC_FIELDS = ("amount", "lat", "lon")
MERCHANT_DETAILS = ("name", "category", "city")
MERCHANT_FIELDS = ("merchant_id", *MERCHANT_DETAILS)
CURRENCIES = ("EUR", "USD", "GBP")
APPROVED = "APPROVED"
DECLINED = "DECLINED"
