"""Business constants of the delivery service, kept in one place.

Every job reads its numbers from here so that a change of tariff or timeout is
one edit. Money is always integer kopecks (1/100 rouble).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Order statuses, in the order of the order lifecycle.
COURIER_FINDING = "CourierFinding"
COURIER_CONFIRMATION = "CourierConfirmation"
COOKING = "Cooking"
READY_FOR_DELIVERY = "ReadyForDelivery"
DELIVERING = "Delivering"
DELIVERED = "Delivered"
FAILURE_BY_COURIER = "FailureByCourier"
FAILURE_BY_RESTAURANT = "FailureByRestaurant"
SUCCESS = "Success"

ORDER_STATUSES = (
    COURIER_FINDING,
    COURIER_CONFIRMATION,
    COOKING,
    READY_FOR_DELIVERY,
    DELIVERING,
    DELIVERED,
    FAILURE_BY_COURIER,
    FAILURE_BY_RESTAURANT,
    SUCCESS,
)
# Finished orders: nothing changes them any more.
FINAL_STATUSES = (SUCCESS, FAILURE_BY_COURIER, FAILURE_BY_RESTAURANT)
# History for a courier: finished, or handed to the client and awaiting the restaurant's verdict.
DONE_STATUSES = FINAL_STATUSES + (DELIVERED,)

# Payment methods and transport kinds.
CASH = "Cash"
CARD = "Card"
ALREADY_PAYED = "AlreadyPayed"
PAY_METHODS = (CASH, CARD, ALREADY_PAYED)
TRANSPORTS = ("Car", "Feet", "Bicycle")

# Kinds of order command, as they appear in the order log.
COMMAND_KINDS = ("create", "offer", "take", "refuse", "expire", "ready", "pick", "deliver", "finalize")

# Account roles.
ROLES = ("admin", "restaurant", "curator", "courier")


@dataclass(frozen=True)
class Rules:
    """Tariffs, limits and switches used by the jobs."""

    # Card orders raise the courier's share by this percentage (truncating division).
    card_surcharge_percent: int = 104
    # Flat amount kept from the courier's share of every paid order, in kopecks.
    courier_flat_fee: int = 1500
    # Terminal fee: card_sum * terminal_fee_num div terminal_fee_den (in roubles).
    terminal_fee_num: int = 2
    terminal_fee_den: int = 10000
    # Share of card takings passed on to the restaurant, in percent.
    card_payout_percent: int = 98
    # Earth radius in miles used by the distance formula.
    earth_radius_miles: float = 3961.0
    metres_per_mile: float = 1609.344
    # An offer older than this many seconds is expired by the sweep.
    offer_timeout_seconds: int = 300
    # Rows per report page.
    page_size: int = 100
    # Late data accepted by the streaming jobs.
    watermark: str = "10 minutes"
    # Card orders need a card terminal; set True for the inverted test, under which couriers
    # with a terminal are refused card orders.
    literal_terminal_check: bool = False
    # Upper bound of assignment rounds in the exclusive dispatch; exceeding it raises.
    # None allows as many as the number of requests can need.
    max_dispatch_rounds: int | None = None
    labels: dict = field(default_factory=lambda: dict(STATUS_LABELS))


# English labels for report display; replaceable by passing another mapping.
STATUS_LABELS = {
    COURIER_FINDING: "Looking for a courier",
    COURIER_CONFIRMATION: "Awaiting courier confirmation",
    COOKING: "Cooking",
    READY_FOR_DELIVERY: "Ready for delivery",
    DELIVERING: "Delivering",
    DELIVERED: "Delivered",
    FAILURE_BY_COURIER: "Failed by courier",
    FAILURE_BY_RESTAURANT: "Failed by restaurant",
    SUCCESS: "Success",
}
METHOD_LABELS = {CASH: "Cash", CARD: "Card", ALREADY_PAYED: "Prepaid"}

DEFAULT_RULES = Rules()
