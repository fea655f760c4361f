"""A small synthetic feed that covers the edge cases allowed by the feed schemas.

IDs are large, sparse and sometimes negative; each child table is skewed so that a third of its rows share one parent;
amounts are negative, very large or exactly half a won; timestamps fall in DST gaps and skip whole years; the category
tree contains a deep chain and cycles; and every nullable field contains some nulls.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse import labels
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.table import Table
from tests.support import make_arrow_table

# Synthetic strings chosen to expose quoting, escaping and encoding bugs.
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "007",
        "NULL",
        "\\N",
        "#first",
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "tab\t",
        " both ",
        "﻿mark",
    ),
    *(
        "lf\nlf",
        "crlf\r\ncrlf",
        "cr\r",
        "\r",
        "\n",
        "nul\x00",
        "한글",
        "한",
        "😀" * 10,
        "긴" * 61,
    ),
)
EDGE_CASE_TIMESTAMPS = (
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2021, 3, 14, 2, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 1, 1),
    datetime(2025, 12, 31, 23, 59, 59),
)
INT_MAX = 2**31 - 1


def write_table(feed_dir: Path, table: Table, rows: Sequence[Sequence]) -> None:
    """Write rows to ``<feed_dir>/<table>.parquet``. Values must be in the table's column order."""
    pq.write_table(
        make_arrow_table(table.ddl, rows), feed_dir / f"{table.name}.parquet"
    )


class EdgeCaseRandom(random.Random):
    def ids(self, count: int, bits: int = 62) -> list[int]:
        small_ids = self.sample(range(-count, 3 * count), count // 2)
        return small_ids + [
            self.randrange(2 ** (bits - 1), 2**bits) * self.choice((1, -1))
            for _ in range(count // 2)
        ]

    def parent(self, parent_ids: Sequence[int]) -> int:
        """Return a skewed foreign key: the first ID (33%), an orphan ID (5%) or a random parent ID (62%)."""
        return self.choices(
            (
                parent_ids[0],
                self.randrange(10**12, 10**12 + 3),
                self.choice(parent_ids),
            ),
            (33, 5, 62),
        )[0]

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def record(self, *values: object) -> tuple | None:
        return self.maybe(tuple(map(self.maybe, values)))

    def label(self, valid_labels: Sequence[str]) -> str:
        return self.choice(valid_labels) + (" " if self.random() < 0.05 else "")

    def text(self) -> str:
        return self.choice(EDGE_CASE_STRINGS)

    def moment(self) -> datetime:
        return self.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            days=self.choice((0, 0, 0, -1, -3, -20))
        )

    def day(self) -> date:
        return self.moment().date()

    def won(self) -> int:
        return self.choice(
            (
                0,
                50,
                150,
                -150,
                1450,
                25_000,
                49_999,
                50_000,
                self.randrange(10**6),
                INT_MAX,
            )
        )

    def money(self) -> Decimal:
        return (
            Decimal(
                self.choice(
                    (0, 50, 5000, -15_000, 145_000, self.randrange(10**8), 10**12 - 1)
                )
            )
            / 100
        )

    def quantity(self) -> int:
        return self.choice((1, 1, 2, 2, 3, 0, -1, 99_999))


def write_edge_case_feed(feed_dir: Path, seed: int = 1) -> None:
    rng = EdgeCaseRandom(seed)
    shopper_ids = rng.ids(60)
    shopper_rows = [
        (key, rng.maybe(rng.text()), rng.text(), rng.text(), 1900, rng.day())
        + (
            rng.label(labels.ACQUISITION_SOURCES),
            "app",
            rng.label(("VIP", "vip", "일반")),
            rng.text(),
            None,
        )
        for key in shopper_ids
    ]
    tables = (
        {feed.SHOPPERS: shopper_rows}
        | _generate_marketplace_tables(rng, shopper_ids)
        | _generate_retail_tables(rng, shopper_ids)
        | _generate_video_tables(rng, shopper_ids)
    )
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_table(feed_dir, table, rows)


def _with_duplicates(rng: EdgeCaseRandom, rows: list[tuple]) -> list[tuple]:
    """Duplicate the first row until it makes up about a third of the table, and 20 sampled rows once each."""
    return rows + [rows[0]] * (len(rows) // 2) + rng.sample(rows, 20)


def _generate_marketplace_tables(
    rng: EdgeCaseRandom, shopper_ids: list[int]
) -> dict[Table, list[tuple]]:
    category_parents = dict.fromkeys((1, 2, 3, 8)) | {
        10 + root: root for root in (1, 2, 3, 8)
    }
    category_parents |= {20 + root: 10 + root for root in (1, 2, 3, 8)}
    category_parents |= {100: 23} | {node + 1: node for node in range(100, 112)}
    category_parents |= {40: 40, 41: 42, 42: 43, 43: 41, 44: 41, 50: 999, 51: 50}
    product_ids = rng.ids(80)
    order_ids = rng.ids(300)
    seller_ids = rng.ids(12)
    category_ids = [23, 21, 21, 22, 28, 28, 28, *category_parents]

    def make_shipment() -> tuple | None:
        shipment_labels = (
            rng.label("AB"),
            rng.label("NS"),
            rng.label(labels.SHIPMENT_STATUSES),
        )
        return rng.record(
            *shipment_labels, rng.moment(), rng.moment(), rng.randrange(-1, 9)
        )

    def make_return_requests() -> list | None:
        statuses = [
            rng.label(labels.RETURN_STATUSES) for _ in range(rng.choice((0, 0, 1, 3)))
        ]
        return rng.maybe(
            [
                rng.record(rng.text(), rng.moment(), rng.won(), status)
                for status in statuses
            ]
        )

    session_rows = [
        (
            key,
            rng.maybe(rng.parent(shopper_ids)),
            rng.maybe(rng.choice((*labels.DEVICES, rng.text()))),
        )
        + (
            rng.maybe(rng.choice((*labels.TRAFFIC_CHANNELS, rng.text()))),
            rng.maybe(rng.moment()),
        )
        + tuple(rng.maybe(rng.choice((0, 0, 0, 1, 1, 2, -1))) for _ in range(3))
        + (rng.choice((None, rng.label(labels.CART_STATUSES))),)
        + (
            rng.maybe(
                [
                    rng.record(rng.parent(product_ids), rng.quantity())
                    for _ in range(rng.randrange(4))
                ]
            ),
        )
        for key in rng.ids(400)
    ]
    return {
        feed.CATEGORIES: [
            (node, parent, 1, rng.text(), 0)
            for node, parent in category_parents.items()
        ],
        feed.PRODUCTS: [
            (
                key,
                rng.parent(seller_ids),
                rng.parent(category_ids),
                EDGE_CASE_STRINGS[index % len(EDGE_CASE_STRINGS)],
                rng.text(),
            )
            + (rng.won(), rng.won(), rng.text(), rng.day())
            for index, key in enumerate(product_ids + [10**15, 10**15 + 1])
        ],
        feed.WEB_ORDERS: [
            (
                key,
                rng.parent(shopper_ids[:40]),
                rng.moment(),
                rng.label(labels.ORDER_STATUSES),
                rng.text(),
            )
            + (
                rng.label(labels.STOREFRONTS),
                rng.won(),
                rng.won(),
                rng.choice((0, 3000, -1)),
                rng.won(),
            )
            + (
                make_shipment(),
                rng.choice(
                    (None, rng.record(rng.randrange(8), rng.won(), rng.moment()))
                ),
            )
            for key in order_ids
        ],
        feed.ORDER_ITEMS: [
            (
                key,
                rng.parent(order_ids),
                rng.parent(product_ids),
                rng.parent(seller_ids),
                rng.quantity(),
                rng.won(),
            )
            + (rng.won(), rng.label((*labels.LINE_STATUSES, *[labels.NORMAL] * 5)))
            + (rng.record(rng.randint(1, 5), 0, rng.moment()), make_return_requests())
            for key in rng.ids(900)
        ],
        feed.WEB_SESSIONS: _with_duplicates(rng, session_rows),
    }


def _generate_retail_tables(
    rng: EdgeCaseRandom, shopper_ids: list[int]
) -> dict[Table, list[tuple]]:
    store_ids = rng.ids(10)
    tenant_ids = rng.ids(8)
    product_ids = rng.ids(60)
    sale_ids = rng.ids(300, bits=58)

    def make_category() -> str:
        return rng.label(("FOOD", "ELECTRONICS", "LIVING"))

    def make_promotion() -> tuple | None:
        start_date = rng.day()
        end_date = start_date + timedelta(days=rng.choice((-1, 0, 2, 19, 400)))
        return rng.record(
            rng.randrange(5),
            make_category(),
            rng.text(),
            start_date,
            end_date,
            rng.money(),
        )

    def make_inventory_snapshot() -> tuple | None:
        snapshot_date = date(2024, rng.randint(1, 2), rng.choice((1, 1, 15)))
        return rng.record(
            rng.randrange(-2, 3),
            snapshot_date,
            rng.choice((-INT_MAX, 0, 9, 10)),
            rng.randint(9, 11),
        )

    return {
        feed.STORES: [
            (
                key,
                rng.text(),
                rng.text(),
                rng.day(),
                1,
                rng.randrange(5),
                None,
                rng.choice((1, 2, None)),
                None,
            )
            + (
                rng.choice((0, 1, None)),
                rng.maybe([make_promotion() for _ in range(rng.choice((0, 30, 30)))]),
            )
            for key in store_ids
        ],
        feed.STORE_PRODUCTS: [
            (
                key,
                rng.parent(tenant_ids),
                rng.parent(store_ids),
                make_category(),
                rng.text(),
                rng.text(),
                rng.money(),
            )
            + (
                rng.money(),
                rng.maybe(
                    [make_inventory_snapshot() for _ in range(rng.randrange(12))]
                ),
            )
            for key in product_ids
        ],
        feed.STORE_SALES: [
            (
                key,
                rng.parent(store_ids[:8]),
                rng.parent(tenant_ids),
                rng.maybe(rng.parent(shopper_ids)),
                1,
                rng.moment(),
            )
            + (
                rng.text(),
                rng.label((*labels.LINE_STATUSES, labels.NORMAL)),
                *(rng.money() for _ in range(4)),
            )
            for key in sale_ids
        ],
        feed.SALE_ITEMS: [
            (
                key,
                rng.parent(sale_ids),
                rng.parent(product_ids),
                rng.quantity(),
                rng.money(),
                rng.money(),
            )
            for key in rng.ids(700)
        ],
    }


def _generate_video_tables(
    rng: EdgeCaseRandom, shopper_ids: list[int]
) -> dict[Table, list[tuple]]:
    title_ids = rng.ids(40)
    watch_history_rows = [
        (
            key,
            *map(
                rng.maybe,
                (rng.parent(shopper_ids), rng.parent(title_ids[:30]), 1, rng.day()),
            ),
        )
        + tuple(
            map(
                rng.maybe,
                (rng.choice((0, -5, 30, rng.randrange(200))), 50, rng.randint(1, 5)),
            )
        )
        for key in rng.ids(400)
    ]
    return {
        feed.TITLES: [
            (
                key,
                rng.maybe(rng.text()),
                rng.maybe(rng.text()),
                None,
                rng.maybe(rng.text()),
                None,
            )
            + (
                rng.maybe(
                    [
                        rng.maybe(rng.choice(("noir", "Noir", "가족", "")))
                        for _ in range(rng.randrange(5))
                    ]
                ),
            )
            + (
                rng.maybe(
                    [
                        rng.record(rng.randrange(4), rng.text(), rng.choice("ab"))
                        for _ in range(8)
                    ]
                ),
            )
            for key in title_ids
        ],
        feed.WATCH_HISTORY: _with_duplicates(rng, watch_history_rows),
    }
