"""Stream factories by name. Each takes a `CurrentState`, which only the two marts use, for their static tables."""

from collections.abc import Callable

from tiffin.entities.current import CurrentState
from tiffin.streaming import loads, marts, monitoring
from tiffin.streaming.runner import Stream

STREAMS: dict[str, Callable[[CurrentState], Stream]] = {
    "outbox_staging": lambda _: loads.outbox_staging(),
    "latest_orders": lambda _: loads.latest_orders(),
    "user_dimension": lambda _: loads.user_dimension(),
    "delivery_dimension": lambda _: loads.delivery_dimension(),
    "product_sales": lambda _: loads.product_sales(),
    "settlement_mart": marts.settlement_mart,
    "ledger_mart": marts.ledger_mart,
    "ingest_monitor": lambda _: monitoring.ingest_monitor(),
    "payment_delivery_match": lambda _: monitoring.payment_delivery_match(),
}
