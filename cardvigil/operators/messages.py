"""Schemas and serialization for the monitor's five outputs as keyed JSON messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json, when

from cardvigil.functions.columns import with_pushdown_barrier
from cardvigil.functions.instants import format_instant, utc_date
from cardvigil.schemas import ORIGIN_COLUMNS

OUTPUT_DAY = "output_day"

_CORRUPT = "_corrupt"


def encode_records(
    df: DataFrame,
    key_column: str,
    fields: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Serialize rows to `msg_key` and `msg_value`, retaining `passthrough_columns`.

    The value is a compact JSON object of `fields` in the given order, with explicit nulls and
    timestamps formatted as UTC strings.
    """
    dtypes = dict(df.dtypes)
    field_columns = (
        format_instant(name).alias(name) if dtypes[name] == "timestamp" else col(name)
        for name in fields
    )
    value = to_json(struct(*field_columns), {"ignoreNullFields": "false"})
    return df.select(
        col(key_column).alias("msg_key"), value.alias("msg_value"), *passthrough_columns
    )


def decode_records(
    messages: DataFrame, fields: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Replace `msg_value` with typed columns, given as a mapping from name to SQL type.

    Unknown fields are ignored. A value that does not match the schema fails the job if `strict`, and
    otherwise yields null for every field.
    """
    schema = ", ".join(
        f"`{name}` {sql_type}"
        for name, sql_type in {**fields, _CORRUPT: "string"}.items()
    )
    options = {
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
    }
    record = col("record")
    field_columns = (
        when(record[_CORRUPT].isNull(), record[name]).alias(name) for name in fields
    )
    passthrough_columns = [name for name in messages.columns if name != "msg_value"]
    return with_pushdown_barrier(
        messages, record=from_json("msg_value", schema, options)
    ).select(*field_columns, *passthrough_columns)


@dataclass(frozen=True, eq=False)
class Output:
    """The message format of one output.

    Attributes:
        name: Name of the table or topic.
        key: Column that becomes the message key.
        fields: The JSON fields of the value, in order, with their SQL types.
        kind: Field that classifies a message in reports.
        detail: Field that distinguishes messages with the same key.
        measure: Field that holds the primary metric, if any.
        traced: Whether a message derives from a single input message, whose log position and timestamp are also stored.
    """

    name: str
    key: str
    fields: Mapping[str, str]
    kind: str
    detail: str
    measure: str | None
    traced: bool

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize result rows to messages, with `kind` and the UTC day as separate columns so neither needs parsing."""
        output_day = utc_date("record_ts" if self.traced else "window_start")
        with_metadata = df.withColumns({"kind": col(self.kind), OUTPUT_DAY: output_day})
        metadata_columns = (
            "kind",
            OUTPUT_DAY,
            *(ORIGIN_COLUMNS if self.traced else ()),
        )
        return encode_records(
            with_metadata, self.key, list(self.fields), metadata_columns
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Deserialize messages into typed columns."""
        return decode_records(messages.drop("kind", OUTPUT_DAY), self.fields)

    def digest(self, messages: DataFrame) -> DataFrame:
        """Project messages onto a summary schema shared by all outputs."""
        summary_fields = {
            name: self.fields[name]
            for name in (self.kind, self.detail, self.measure)
            if name
        }
        return decode_records(
            messages.select("msg_key", "msg_value"), summary_fields
        ).select(
            lit(self.name).alias("output"),
            "msg_key",
            col(self.kind).alias("kind"),
            col(self.detail).alias("detail"),
            (col(self.measure) if self.measure else lit(None))
            .cast("double")
            .alias("measure"),
        )


# The wire formats of the five outputs.
DEAD_LETTERS = Output(
    name="dlq",
    key="msg_key",
    fields={"reason": "string", "raw": "string"},
    kind="reason",
    detail="raw",
    measure=None,
    traced=True,
)
VELOCITY_ALERTS = Output(
    name="alerts.velocity",
    key="card_id",
    fields={
        "type": "string",
        "card_id": "string",
        "count": "bigint",
        "window_start": "string",
        "window_end": "string",
    },
    kind="type",
    detail="window_start",
    measure="count",
    traced=False,
)
TRAVEL_ALERTS = Output(
    name="alerts.geo",
    key="card_id",
    fields={
        "type": "string",
        "card_id": "string",
        "from_city": "string",
        "to_city": "string",
        "distance_km": "double",
        "minutes": "double",
        "from_ts": "string",
        "to_ts": "string",
    },
    kind="type",
    detail="to_ts",
    measure="distance_km",
    traced=True,
)
AMOUNT_ALERTS = Output(
    name="alerts.amount",
    key="card_id",
    fields={
        "type": "string",
        "card_id": "string",
        "amount": "double",
        "average": "double",
        "ratio": "double",
        "tx_id": "string",
        "timestamp": "string",
    },
    kind="type",
    detail="tx_id",
    measure="average",
    traced=True,
)
MERCHANT_STATISTICS = Output(
    name="merchant.stats",
    key="merchant_id",
    fields={
        "type": "string",
        "merchant_id": "string",
        "name": "string",
        "category": "string",
        "city": "string",
        "volume": "bigint",
        "total_amount": "double",
        "declined_rate": "double",
        "suspect": "boolean",
        "window_start": "string",
        "window_end": "string",
    },
    kind="type",
    detail="window_start",
    measure="volume",
    traced=False,
)

RULE_OUTPUTS = (VELOCITY_ALERTS, TRAVEL_ALERTS, AMOUNT_ALERTS, MERCHANT_STATISTICS)
OUTPUTS = (DEAD_LETTERS, *RULE_OUTPUTS)
