"""Test feed builders. All data is synthetic, including the corrupted text."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayframe.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOCKBOX_AND_FIRST_AID = '["Lockbox", "First aid kit"]'

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def write_feed(path: Path, feed: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the feed's schema. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in SCHEMAS[feed].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_feeds(data_dir: Path, **feeds: list[dict]) -> str:
    """Write all six feeds and return the directory. Omitted feeds are written empty."""
    for feed in SCHEMAS:
        write_feed(data_dir / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(data_dir)


def listing(
    listing_id, neighborhood="North", amenities=LOCKBOX_AND_FIRST_AID, **others
) -> dict:
    defaults = {"host_id": 1, "room_type": "Private room", "price": "$100.00"}
    return (
        defaults
        | {"id": listing_id, "neighborhood": neighborhood, "amenities": amenities}
        | others
    )


def night(
    listing_id, night_date, available="t", reservation=None, price="100", limits=(1, 30)
) -> dict:
    night_date = day(night_date) if isinstance(night_date, str) else night_date
    values = (listing_id, night_date, available, reservation, price, *limits)
    return dict(zip(SCHEMAS["calendar"], values, strict=True))


def night_update(
    loaded_at, listing_id, night_date, available=True, reservation=None, price=100
) -> dict:
    row = night(listing_id, night_date, available, reservation, Decimal(price))
    return row | {"loaded_at": parse_timestamp(loaded_at)}


def make_amenity_edit(listing_id, change_at, amenities) -> dict:
    change_at = parse_timestamp(change_at) if isinstance(change_at, str) else change_at
    return {"listing_id": listing_id, "change_at": change_at, "amenities": amenities}


def make_example_feeds() -> dict[str, list[dict]]:
    """Build feeds small enough to verify by hand: five listings and an orphan over five nights."""
    return {
        "listings": [
            listing(1, "North", '["Air conditioning","Lockbox","First aid kit"]'),
            listing(2, "North", '["Wifi"]'),
            listing(3, "South", None),
            listing(4, "East", "[]"),
            listing(
                5, "South", '["Lockbox","First aid kit","Central air conditioning"]'
            ),
            listing(None, "North", "[]"),
        ],
        "amenities_changelog": [
            make_amenity_edit(2, "2022-06-30 08:00", '["Air conditioning"]'),
            make_amenity_edit(
                2, "2022-06-30 20:00", '[" LOCKBOX ","first aid kit",""]'
            ),
            make_amenity_edit(
                2, "2022-07-01 09:00", '["Lockbox","First aid kit","Air conditioning"]'
            ),
            make_amenity_edit(2, "2022-07-03 09:00", "not json"),
            make_amenity_edit(9, "2022-07-01 00:00", '["Air conditioning"]'),
        ],
        "calendar": [
            night(1, "2022-06-29", "f", 100, "$1,000.00"),
            night(1, "2022-06-29", "t", None, "$900.00"),
            night(1, "2022-06-30", "t", limits=(1, 2)),
            night(1, "2022-07-01", "TRUE", limits=(2, None)),
            night(1, "2022-07-02", "1", limits=(3, 30)),
            night(1, "2022-07-03", "t", None, "$1,100.00", limits=(None, 30)),
            night(2, "2022-06-29", "f", 200, "80"),
            night(2, "2022-06-30", "t", None, "80"),
            night(2, "2022-07-01", "t", None, "80"),
            night(2, "2022-07-02", "false", 201, "90"),
            night(2, "2022-07-03", "0", 201, "100"),
            night(3, "2022-06-29", "f", 300, "50"),
            night(3, "2022-06-29", "f", 300, "50"),
            night(3, "2022-07-03", "t", None, "40"),
            night(4, "2022-06-29", "t", None, "0"),
            night(4, "2022-07-03", "f", None, "60"),
            night(5, "2022-06-29", "t", None, "70", limits=(2, 30)),
            night(5, "2022-07-01", "t", None, "70", limits=(2, 30)),
            night(5, "2022-07-02", "f", 500, "70", limits=(2, 30)),
            night(9, "2022-06-29", "f", 900, "200", limits=(30, 90)),
            night(9, "2022-07-03", "f", 901, "210", limits=(30, 90)),
            night(None, "2022-06-29", "t", None, "10"),
        ],
    }


def make_messy_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small feeds with frequent nulls, ties, duplicates and malformed values."""
    return _MessyFeedGenerator(seed).feeds()


class _MessyFeedGenerator:
    """Samples from low-cardinality values to force collisions. Listing 1 is the hot key."""

    ids = [1] * 8 + [-3, 0, *range(2, 19), None]
    days = [
        *(day("2021-07-12") + timedelta(offset) for offset in range(55)),
        *(day("2022-03-11") + timedelta(offset) for offset in range(4)),
        *(day("2022-07-01") + timedelta(offset) for offset in range(11)),
    ]
    # 02:30 on 2022-03-13 falls in the daylight saving gap of the session time zone.
    times = [
        "00:00",
        "01:59",
        "02:30",
        "03:00",
        "03:30:00.000001",
        "23:45",
        "23:59:59.999999",
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def feeds(self) -> dict[str, list[dict]]:
        full_calendar = [
            self.night(key, night_date)
            for key in sorted(set(self.ids[:-3]))
            for night_date in self.days
        ]
        calendar = self.random.sample(full_calendar, len(full_calendar) * 19 // 20)
        calendar += [
            self.night(self.pick(self.ids), self.pick(self.days)) for _ in range(400)
        ]
        calendar += [self.night(self.pick(self.ids), None) for _ in range(15)]
        listing_updates = [self.listing(self.pick(self.ids)) for _ in range(25)]
        listings = [self.listing(key) for key in (-3, *range(13), 18, 40, None, None)]
        return {
            "listings": [
                *listings,
                listing(41, host_id=None),
                listing(42, room_type="Tent"),
            ],
            "calendar": self.with_repeats(calendar),
            "amenities_changelog": self.with_repeats(self.edits(45)),
            "listing_updates": self.loaded(listing_updates),
            "calendar_updates": self.loaded([self.night_update() for _ in range(400)]),
            "amenity_updates": self.loaded(self.edits(20)),
        }

    def pick(self, common_values, edge_cases=()):
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < 0.12 else common_values
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def loaded(self, rows: list[dict]) -> list[dict]:
        load_times = [
            "12 08:00:00",
            "12 08:00:20",
            "12 08:59:59.999999",
            "12 09:00",
            "14 23:30",
        ]
        timestamped = [
            row | {"loaded_at": parse_timestamp(f"2022-07-{self.pick(load_times)}")}
            for row in rows
        ]
        return self.with_repeats(timestamped)

    def price(self):
        padded = "\N{NO-BREAK SPACE}95.50\n"
        edge_cases = [
            "$1,200.00",
            "-$5",
            "0",
            "1.234,56",
            "7.000000001",
            padded,
            "ask",
            "",
            None,
        ]
        return self.pick(["$100.00", "100", "$95.50", "120"], edge_cases)

    def amenities(self):
        variants = [
            (0.85, ["Lockbox", " LOCKBOX\t"]),
            (0.85, ["First aid kit", "first aid kit\N{NO-BREAK SPACE}"]),
            (0.5, ["Air conditioning", "air Conditioning"]),
            (0.5, ["Crêpe pan", "CRÊPE PAN", "Central air conditioning"]),
            (0.5, ["Wifi", "Lockbox", 'Pots, "pans"', 5, True, None, " "]),
        ]
        items = [
            self.pick(names)
            for probability, names in variants
            if self.random.random() < probability
        ]
        self.random.shuffle(items)
        return self.pick(
            [json.dumps(items)], ["[]", "['Wifi']", '["Wifi"', "null", "{}", "", None]
        )

    def listing(self, listing_id) -> dict:
        return listing(
            listing_id,
            self.pick(["North", "North", "South", "Öst", "NORTH"], ["South ", None]),
            self.amenities(),
            name=self.pick(["Loft", "loft", None]),
            host_id=self.pick([1, 1, 2, 3, 4, 5], [None]),
            room_type=self.pick(
                ["Private room", "Hotel room"], ["private room", "Tent", None]
            ),
            price=self.price(),
            beds=self.pick([1, 2, None]),
        )

    def limits(self) -> tuple:
        min_nights = self.pick([1, 2, 2, 2, 3], [0, -1, 9, None])
        return min_nights, self.pick([30, 30, 30, 4], [0, -2, 1, 2**31 - 1, None])

    def night(self, listing_id, night_date) -> dict:
        period = night_date.toordinal() // 5 if night_date else 0
        is_booked = (period + (listing_id or 0)) % 4 == 0
        unique_id = period * 100 + (listing_id or 0)
        shared_id = (listing_id or 0) // 5 * 10 + (
            (listing_id or 0) + self.pick([0, 1])
        ) % 5
        reservation = (
            self.pick([unique_id], [shared_id, unique_id - 400, None])
            if is_booked
            else None
        )
        available = self.pick(
            ["f" if is_booked else "t"], [" TRUE", "1", "T", "t ", "0", "yes", None]
        )
        return night(
            listing_id, night_date, available, reservation, self.price(), self.limits()
        )

    def night_update(self) -> dict:
        recent_days = [day("2022-07-06") + timedelta(offset) for offset in range(9)]
        return night(
            self.pick(self.ids),
            self.pick(
                self.pick([recent_days, recent_days, self.days]),
                [None, day("2021-12-24")],
            ),
            self.pick([True, True, False], [None]),
            self.pick([None, None, 7, 8]),
            self.pick([Decimal(100), Decimal("95.50")], [Decimal(-1), None]),
            self.limits(),
        )

    def edits(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            listing_id = self.pick(self.ids)
            edit_date = self.pick(
                self.days[::3], [day("2021-04-01"), day("2021-07-13")]
            )
            timestamps = [
                parse_timestamp(f"{edit_date} {time}")
                for time in self.random.sample(self.times, 2)
            ]
            for _ in range(self.pick([1, 1, 2, 4])):
                rows.append(
                    make_amenity_edit(
                        listing_id, self.pick(timestamps, [None]), self.amenities()
                    )
                )
        return rows
