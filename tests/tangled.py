"""Generate small landing tables with a high rate of edge cases. All data, including malformed text, is synthetic.

Keys and timestamps are drawn from short lists, so ties, duplicates, midnight boundaries and updates are frequent.
Landing timestamps are independent of sequence numbers and IDs, and some timestamps fall in a DST gap.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import (
    courier,
    delivery,
    line,
    order,
    payment,
    rank,
    restaurant,
    user,
)

TIMES = [
    datetime(2023, 12, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 18, 14, 59, 500000),
    datetime(2024, 2, 28, 23, 59, 59),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 15, 0, 0, 250),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30, 7, 125000),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 1),
]
LANDING_TIMES = [
    datetime(2023, 12, 1),
    datetime(2024, 1, 2, 23, 45),
    *TIMES[3:8],
    datetime(2024, 3, 10, 2, 15),
    TIMES[-2],
]
NAMES = [
    "Zed",
    "zed",
    "Zed ",
    "",
    "Ёлка",
    "é",
    "￮",
    "🙂",
    'say "hi"\\\n\t\x01',
    "[x]",
    "12.50",
]
RESTAURANT_KEYS = [f"r{number}" for number in range(8)]
USER_KEYS = ["", *(f"u{number}" for number in range(11))]
ORDER_KEYS = [f"o{number}" for number in range(60)]
PRODUCT_KEYS = [f"p{number}" for number in range(12)]
COURIER_KEYS = [f"c{number}" for number in range(7)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def maybe_replace(value, *replacements, rate=0.06):
        return choice(replacements or [None]) if rng.random() < rate else value

    def make_amount():
        return choice([0, 0.00002, 12.5, 99.99999, 300, "1.5e2", "7.123455", 2500])

    def make_timestamps():
        update_ts = maybe_replace(
            choice(TIMES), None, datetime(1970, 1, 1), datetime(2022, 1, 1)
        )
        return {"landed_ts": choice(LANDING_TIMES), "update_ts": update_ts}

    def maybe_corrupt_json(row, column):
        text = row[column]
        return row | {
            column: maybe_replace(
                text,
                text[:-9],
                "null",
                "[]",
                "{}",
                text + "}",
                text.replace("_id", "_ID", 1),
            )
        }

    def make_menu_item():
        item = {
            "_id": maybe_replace(choice(PRODUCT_KEYS)),
            "name": maybe_replace("soup", None, "Soup"),
            "category": choice([None, "hot"]),
        }
        return maybe_replace(
            item
            | {
                "price": maybe_replace(
                    Decimal(choice(["12.5", "300"])), None, Decimal(-1)
                )
            }
        )

    def make_order(seq):
        is_early = seq < 200
        item = {
            "id": choice(PRODUCT_KEYS),
            "name": choice(NAMES),
            "price": Decimal("0.00001"),
            "quantity": maybe_replace(2),
        }
        fields = {
            "order_date": maybe_replace(
                choice(TIMES), None, datetime(2001, 1, 1), datetime(2500, 1, 1)
            ),
            "cost": maybe_replace(
                Decimal(choice(["0", "12.5", "300", "99.99999", "2500"]))
            ),
            "order_items": choice([None, [], [None], [item, item]]),
            "note": maybe_replace(choice(NAMES)),
        }
        status = maybe_replace(
            choice(["CLOSED", "CLOSED", "CLOSED", "OPEN", "CANCELLED"]),
            None,
            "closed",
            "CLOSED ",
        )
        key = choice(ORDER_KEYS[:15] if is_early else ORDER_KEYS[15:])
        foreign_keys = (
            ("steady", "steady")
            if is_early
            else (
                maybe_replace(choice(RESTAURANT_KEYS), "R0"),
                maybe_replace(choice(USER_KEYS), "u0 ", None),
            )
        )
        return order(
            seq, key, status, *foreign_keys, **fields, **make_timestamps()
        ) | maybe_replace({}, {"restaurant": None}, rate=0.03)

    def make_payment(event_id):
        edge_cases = [
            {"quantity": 1.0},
            {"quantity": "2"},
            {"price": "1,5"},
            {"bonus_grant": None},
            {"price": -1},
        ]
        lines = (
            maybe_replace(
                line(
                    choice(PRODUCT_KEYS),
                    make_amount(),
                    make_amount(),
                    make_amount(),
                    **maybe_replace({}, *edge_cases),
                ),
                rate=0.02,
            )
            for _ in range(choice([0, 1, 1, 1, 2, 3]))
        )
        event_type = maybe_replace("bonus_transaction", "Bonus_Transaction", "promo")
        fields = {
            "event_ts": choice(TIMES),
            "landed_ts": choice(LANDING_TIMES),
            "event_type": event_type,
        }
        event = payment(
            event_id,
            maybe_replace(choice(ORDER_KEYS), "lost"),
            *lines,
            account=choice([1, 2, 3, "4", 99]),
            **fields,
        )
        return maybe_corrupt_json(event, "event_value")

    def make_delivery(seq):
        order_ts = choice(TIMES)
        payload_fields = {
            "delivery_ts": maybe_replace(
                order_ts + timedelta(minutes=choice([-5, 0, 20, 45, 180, 900])),
                "2024-02-30 10:00:00",
            ),
            "address": choice(NAMES),
            "rate": maybe_replace(choice([3, 4, 5, 5, "5"]), 0, 4.7, None, [5]),
            "sum": maybe_replace(make_amount(), -3, "1,5"),
            "tip_sum": maybe_replace(choice([0, 10.005, "3", None]), -1, "lots"),
        }
        foreign_keys = maybe_replace(choice(ORDER_KEYS), "lost"), maybe_replace(
            choice(COURIER_KEYS), "lost", None
        )
        record = delivery(
            seq,
            f"d{rng.randrange(90)}",
            *foreign_keys,
            order_ts,
            choice(LANDING_TIMES),
            **payload_fields,
        )
        return maybe_corrupt_json(record, "payload") | maybe_replace(
            {}, {"payload": None}, rate=0.02
        )

    initial_timestamps = {"landed_ts": LANDING_TIMES[0], "update_ts": TIMES[0]}
    events = [make_payment(event_id) for event_id in range(0, 480, 3)]
    deliveries = [make_delivery(seq) for seq in range(1, 400, 2)]
    resent_deliveries = [
        row
        | {"seq": row["seq"] + 1, "landed_ts": TIMES[6] + timedelta(hours=row["seq"])}
        for row in deliveries
    ]
    tables = {
        "order_docs": [make_order(seq) for seq in range(5, 900, 5)],
        "restaurant_docs": [restaurant(1, "steady", **initial_timestamps)]
        + [
            restaurant(
                seq,
                choice(RESTAURANT_KEYS),
                maybe_replace(choice(NAMES[:4] if seq % 4 else NAMES), rate=0.15),
                **make_timestamps(),
            )
            | {
                "menu": maybe_replace(
                    [make_menu_item() for _ in range(choice([0, 3, 6, 9]))]
                )
            }
            for seq in range(2, 80, 2)
        ],
        "user_docs": [user(1, "steady", **initial_timestamps)]
        + [
            user(
                seq,
                choice(USER_KEYS),
                maybe_replace(choice(NAMES)),
                maybe_replace(choice(NAMES)),
                **make_timestamps(),
            )
            for seq in range(2, 45)
        ],
        "bonus_outbox": events + rng.choices(events, k=25),
        "bonus_users": [
            {
                "id": account,
                "order_user_id": maybe_replace(choice(USER_KEYS[:5]), rate=0.2),
            }
            for account in range(9)
        ],
        "bonus_ranks": [
            rank(0, 1, 0),
            rank(1, 2, 1000),
            rank(2, 3, 1000),
            rank(3, -4, 4000),
        ],
        "courier_feed": [
            maybe_corrupt_json(
                courier(
                    seq,
                    choice(COURIER_KEYS),
                    maybe_replace(choice(NAMES), rate=0.12),
                    landed_ts=choice(LANDING_TIMES),
                ),
                "payload",
            )
            for seq in range(35)
        ],
        "delivery_feed": deliveries + rng.sample(resent_deliveries, 30),
        "workflow_state": [
            {
                "workflow_key": "payments_to_dds",
                "workflow_settings": json.dumps({"last_loaded_event_id": "200"}),
            },
            {
                "workflow_key": "orders_to_stg",
                "workflow_settings": '{"last_loaded_ts": "2024-01-31T18:14:59.5"}',
            },
            {
                "workflow_key": "users_to_stg",
                "workflow_settings": '{"last_loaded_ts": "2024-02-30 00:00:00"}',
            },
            {
                "workflow_key": "outbox_to_stg",
                "workflow_settings": '{"last_loaded_id": 1',
            },
            {
                "workflow_key": "ranks_to_stg",
                "workflow_settings": '{"last_loaded_id": 70}',
            },
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
