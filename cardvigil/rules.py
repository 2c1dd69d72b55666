"""Thresholds and alert types for the four fraud rules."""

from dataclasses import dataclass
from datetime import timedelta

# Values of the `type` field that downstream consumers match on.
VELOCITY_ATTACK = "velocity_attack"
IMPOSSIBLE_TRAVEL = "impossible_travel"
BIG_TICKET = "big_ticket"
MERCHANT_OUTAGE = "merchant_outage"
MERCHANT_STATS = "merchant_stats"

ALERT_TYPES = (VELOCITY_ATTACK, IMPOSSIBLE_TRAVEL, BIG_TICKET, MERCHANT_OUTAGE)


@dataclass(frozen=True)
class Rules:
    """Settings shared by the batch and streaming implementations of every rule.

    Attributes:
        velocity_window: Length of the tumbling window in which a card's payments are counted.
        velocity_count: Minimum payment count in that window to trigger an alert.
        travel_km: A travel alert requires a distance strictly greater than this.
        travel_time: A travel alert requires an elapsed time strictly less than this.
        amount_factor: An amount triggers an alert if it is strictly above this multiple of the card's mean.
        amount_history: Minimum number of prior payments before a card's mean is used.
        merchant_window: Length of the tumbling window for merchant statistics.
        outage_share: A merchant window is flagged if its decline rate is strictly above this.
        grace: How long after its end a window still accepts late rows, in stream time.
        id_memory: How long streaming jobs retain a transaction ID for deduplication, in stream time.
    """

    velocity_window: timedelta = timedelta(minutes=1)
    velocity_count: int = 5
    travel_km: float = 500.0
    travel_time: timedelta = timedelta(minutes=10)
    amount_factor: float = 10.0
    amount_history: int = 5
    merchant_window: timedelta = timedelta(minutes=5)
    outage_share: float = 0.40
    grace: timedelta = timedelta(minutes=2)
    id_memory: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if min(self.window_sizes) <= timedelta(0):
            raise ValueError("window lengths must be positive")
        if min(self.grace, self.id_memory) < timedelta(0):
            raise ValueError("grace and id_memory must not be negative")
        if self.amount_history < 1:
            raise ValueError("amount_history must be at least 1")

    @property
    def window_sizes(self) -> list[timedelta]:
        """The distinct tumbling window sizes, in ascending order."""
        return sorted({self.velocity_window, self.merchant_window})


DEFAULT_RULES = Rules()
