"""Synthetic edge-case test data for a small fleet.

Values are sampled from short lists, so ties and exact boundary values are common. Each feed is
skewed: a hot key holds about half of the rows, and duplicates of a single row make up a third.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from plumeworks.sources.feeds import ASSETS, SITES, Feed
from tests.support import at

BIG_ID = 5_000_000_000
ASSET_IDS = [1] * 8 + [2, 2, 3, 4, 5, 6, BIG_ID, 99, None]
SITE_IDS = [10] * 5 + [11, 12, 13, 77, None]
# Day offsets around both run cutoffs, a week boundary, the leap day and the start of DST.
DAYS = [-1, 0, 1, 2, 3, 4, 6, 7, 8, 13, 14, 21, 24, 28, 29, 30, 38]
STATUSES = [
    "NORMAL",
    "NORMAL",
    "WARNING",
    "CRITICAL",
    "CRITICAL",
    "WARNING ",
    "normal",
    "",
    None,
]
OPERATIONS = ["INSERT", "UPDATE", "UPDATE", "DELETE", "delete", None]
LINE_BREAKS = ["two\nlines", "cr\r\nlf\r"]
TEXTS = [
    "plain",
    " padded ",
    'say "hi", twice',
    *LINE_BREAKS,
    "c:\\",
    "Süd ☃",
    "",
    None,
]
FLOW_RATES = ["0", " 8.0 ", "1.2e+02", ".5", "7.", "-3", "12,5", "1d", "", None]
MALFORMED_TIMESTAMPS = ["2024-02-30 10:00:00", "2024-02-01", "2024-02-01 25:00:00", ""]


class _RecordFactory:
    def __init__(self, seed: int, flood: bool):
        self.random = random.Random(seed)
        self.flood = flood

    def pick(self, *values):
        return self.random.choice(values)

    def instant(self) -> datetime:
        quarter_hours = self.pick(*range(-6, 14), 48)
        return at(
            self.pick(*DAYS),
            minutes=15 * quarter_hours,
            microseconds=self.pick(0, 0, 0, 1),
        )

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def measure(self, low: float, high: float, *edge_values: float) -> float | None:
        typical_value = round(self.random.uniform(low, high), 3)
        return self.pick(
            typical_value, typical_value, typical_value, None, None, *edge_values
        )

    def arrival(self, event_time: datetime | None) -> datetime:
        delay = timedelta(minutes=self.pick(-5, 0, 15, 15, 60, 61, 3000, 25_000))
        return (event_time or self.instant()) + delay

    def rows(self, count: int, make_record) -> list[dict]:
        records = [make_record(number) for number in range(count)]
        if self.flood:
            records += self.random.choices(records, k=count // 10) + [
                self.pick(*records)
            ] * (count // 2)
        self.random.shuffle(records)
        return records

    def reading(self, number: int) -> dict:
        event_time = self.maybe(self.instant())
        return {
            "emission_id": self.maybe(BIG_ID + self.pick(number, number, number // 2)),
            "asset_id": self.pick(*ASSET_IDS),
            "site_id": self.pick(*SITE_IDS),
            "timestamp": event_time,
            "methane_level": self.measure(-1, 130, 0.0, 100.0, 150.5, 150.5, 150.5),
            "co2_level": self.measure(400, 900),
            "nox_level": self.measure(0, 50),
            "temperature": self.measure(-10, 60, -999.0),
            "pressure": self.measure(100, 1100, 1000.0),
            "flow_rate": self.pick(*FLOW_RATES),
            "alert_status": self.pick(*STATUSES),
            "received_at": self.arrival(event_time),
        }

    def change(self) -> dict:
        changed_at = self.maybe(self.instant())
        return {
            "asset_id": self.pick(*ASSET_IDS),
            "changed_at": changed_at,
            "operation": self.pick(*OPERATIONS),
            "received_at": self.arrival(changed_at),
        }

    def config_change(self, number: int) -> dict:
        return self.change() | {
            "config_id": self.maybe(number // 2),
            "operational_status": self.pick("ACTIVE", "ACTIVE", "STANDBY", None),
            "methane_limit": self.pick(100.0, 100.0, 50.0, None),
        }

    def valve_change(self, number: int) -> dict:
        return self.change() | {
            "valve_id": self.pick(1, 1, 1, 1, 2, 3, BIG_ID, None),
            "change_seq": self.maybe(number % 7),
            "compliance_status": self.pick(
                *["NON_COMPLIANT"] * 4, "COMPLIANT", "pending", None
            ),
            "leak_rate": self.measure(0, 90),
        }

    def alert(self, number: int) -> dict:
        raised_at = self.instant()
        return {
            "alert_id": self.maybe(self.pick(*[number] * 9, number // 2)),
            "asset_id": self.pick(*ASSET_IDS),
            "raised_at": self.maybe(raised_at),
            "resolved_at": self.pick(
                None, self.arrival(raised_at), self.arrival(raised_at)
            ),
            "severity": self.pick("CRITICAL", "CRITICAL", "critical", None),
            "alert_type": self.pick("METHANE", "METHANE", "POWER", None),
        }

    def job(self, number: int) -> dict:
        started_at = self.instant()
        return {
            "maintenance_id": number // 2,
            "asset_id": self.pick(*ASSET_IDS[:-1]),
            "started_at": self.maybe(started_at),
            "ended_at": self.maybe(self.arrival(started_at)),
            "maintenance_type": self.pick(
                "CORRECTIVE", "PREVENTIVE", "corrective", "", None
            ),
            "cost": self.maybe(Decimal(self.random.randrange(10**12)) / 100),
            "travel_miles": self.measure(-5, 300, 0.0, 0.1 + 0.2, 1e-7),
            "notes": self.pick(*TEXTS),
        }

    def calibration(self, number: int) -> dict:
        return {
            "calibration_id": self.maybe(number // 3),
            "asset_id": self.pick(*ASSET_IDS),
            "calibrated_at": self.maybe(self.instant()),
            "valid_until": self.maybe(self.instant()),
            "reference_value": self.pick(25.0, 50.0, 50.0, 0.0, None),
            "measured_value": self.measure(20, 60, 0.0),
            "inspector_id": self.pick(1, 1, 2, 3, 4, None),
        }

    def weather(self, _: int) -> dict:
        return {
            "site_id": self.pick(*SITE_IDS),
            "weather_date": self.maybe(self.instant().date()),
            "air_temperature": self.measure(-5, 30),
            "wind_speed": self.measure(0, 9),
            "precipitation": self.pick(0.1, None),
        }

    def production(self, number: int) -> dict:
        return {
            "production_id": self.maybe(number // 4),
            "site_id": self.pick(*SITE_IDS),
            "production_date": self.maybe(self.instant().date()),
            "gas_volume": self.measure(-20, 200, 0.0),
        }

    def regulation(self, number: int) -> dict:
        return {
            "regulation_id": number // 2,
            "title": self.pick(*TEXTS),
            "pollutant": self.pick("METHANE", "METHANE", "CO2", "NOX", "methane", None),
            "asset_type": self.pick("Compressor", "compressor", None),
            "daily_limit": self.pick(20.0, 100.0, 600.0, None),
            "effective_from": self.pick(date(2024, 2, 2), date(2024, 2, 29), None),
            "effective_to": self.pick(date(2024, 2, 8), date(2024, 2, 29), None),
        }

    def time_text(self) -> str:
        valid_timestamp = self.instant().strftime(
            self.pick("%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M:%S ")
        )
        return self.pick(*[valid_timestamp] * 9, *MALFORMED_TIMESTAMPS)

    def csv_file(self, generators: dict, ragged: bool) -> str:
        columns = [
            *generators,
            *self.pick([], [], ["remark"], [next(iter(generators))], [""]),
        ]
        columns = self.pick(columns, columns, columns[::-1])
        lines = [
            "",
            ",".join(self.pick(name, name, f" {name.upper()} ") for name in columns),
        ]
        for _ in range(self.pick(0, 3, 12, 12)):
            values = [
                generators[name]() if name in generators else '"a, b"'
                for name in columns
            ]
            values = self.pick(
                *[values] * 4, values[:-2] if ragged else values, [*values, "extra"]
            )
            lines += [",".join(values), *self.pick([], [], [], ["   "])]
        line_ending = self.pick("\n", "\r\n")
        return line_ending.join(lines[self.pick(0, 1, 1) :]) + self.pick(
            "", line_ending
        )

    def landed_files(self) -> list[dict]:
        def pick_numeric_string() -> str:
            return self.pick(
                "12.5", " 7 ", "-1e2", '"3,5"', '"4"', "<0.1", "NaN", " ", '""', ""
            )

        reading_generators = {
            "emission_id": lambda: self.pick(
                str(BIG_ID), "+7", "12.7", "x", "9" * 20, ""
            ),
            "asset_id": lambda: self.pick("1", " 2 ", ""),
            "timestamp": self.time_text,
            "methane_level": pick_numeric_string,
            "pressure": lambda: self.pick("1", "2.5"),
            "alert_status": lambda: self.pick("NORMAL", " Warning ", ""),
        }
        shift_generators = {
            "shift_id": lambda: self.pick("1", "2", str(BIG_ID), "tbd"),
            "site_id": lambda: self.pick("10", "10", "11", "77", "x"),
            "starts_at": self.time_text,
            "ends_at": self.time_text,
            "crew": lambda: self.pick("Crew A", '"Crew B, relief"', "Équipe ", ""),
            "headcount": lambda: self.pick("4", "4.5", str(BIG_ID), ""),
        }
        inspector_generators = {
            "inspector_id": lambda: self.pick("1", "2", " 3", ""),
            "certified_until": lambda: self.pick("2024-02-02", " 2024-02-08", ""),
            "seen_at": lambda: self.pick("2024-02-02", "2024-02-02T10:00:00"),
        }
        contents = {
            "notes.csv": "a,b\n1,2\n",
            "other/blank.csv": " \n",
            "other/b.csv": "lonely",
        }
        feeds = {
            "field_readings": reading_generators,
            "shift_schedule": shift_generators,
            "inspectors": inspector_generators,
        }
        for feed, generators in feeds.items():
            for name in [
                *(f"{n}.csv" for n in range(7)),
                "8.csv.tmp",
                "9.CSV",
                "archive/1.csv",
            ]:
                contents[f"{feed}/{name}"] = self.csv_file(
                    generators, ragged=generators is not shift_generators
                )
            contents[f"{feed}/1 copy.csv"] = contents[f"{feed}/1.csv"]
            contents[f"{feed}/empty.csv"] = contents[f"{feed}/void.csv"] = ""
        return [
            {"file_path": path, "received_at": self.instant(), "content": content}
            for path, content in contents.items()
        ]

    def statement(
        self, feed: Feed, base_rows: list[tuple], ids: list[int | None]
    ) -> dict:
        record = dict(
            zip(
                feed.columns, (self.pick(*ids), *self.pick(*base_rows)[1:]), strict=True
            )
        )
        return record | {
            "operation": self.pick(*OPERATIONS),
            "received_at": at(self.pick(*DAYS)),
        }

    def file_delivery(self, number: int) -> dict:
        """Generate a write or delete event for a change-feed file. One in ten may lack an asset ID."""
        generators = {
            "config_id": lambda: self.pick("1", " 1", "x"),
            "valve_id": lambda: self.pick("1", str(BIG_ID)),
            "asset_id": lambda: self.pick("1", "2", "2" if number % 10 else ""),
            "changed_at": lambda: self.pick(
                "2024-02-01 10:00:00", "2024-02-01T10:00:00", ""
            ),
            "operation": lambda: self.pick("UPDATE", "update "),
            "methane_limit": lambda: self.pick("1e2", "100"),
            "leak_rate": lambda: self.pick("0.5", "<0.1"),
        }
        feed = self.pick("asset_config_changes", "valve_compliance_changes")
        return {
            "delivery_id": number,
            "file_path": f"{feed}/{self.pick('a.csv', 'b.csv', 'c.csv', 'd.csv.tmp')}",
            "received_at": at(self.pick(*DAYS)),
            "content": self.pick(None, *[self.csv_file(generators, ragged=False)] * 4),
        }


def generate_edge_case_records(seed: int, flood: bool = True) -> dict[str, list[dict]]:
    """Generate records for every feed, adding bulk duplicate rows if `flood` is set."""
    factory = _RecordFactory(seed, flood)
    # The hierarchy has a cycle (1, 2, 3), two parents (4), a self-loop (6) and a missing parent.
    assets = [
        (1, "Hub", "Compressor", "ACTIVE", 10, 2),
        (2, 'The "Twin" ', "Wellhead", "ACTIVE", 11, 3),
        (2, 'The "Twin" ', "Wellhead", "ACTIVE", 11, 3),
        (3, None, None, None, None, 1),
        (4, "Ølfelt", "compressor", "STANDBY", 12, 1),
        (4, "Zeta", "Compressor", "ACTIVE", 10, 5),
        (5, "Tank", "Storage Tank", "RETIRED", 13, 404),
        (6, "Flare", "Flare Stack", "ACTIVE", 13, 6),
        (7, "Spare", "Wellhead", "STANDBY", 10, None),
        (BIG_ID, "Far", "Wellhead", "ACTIVE", 11, 4),
        (None, "Nameless", "Wellhead", "ACTIVE", 10, 1),
    ]
    sites = [
        (10, "North, upper", "Well Pad", "Basin"),
        (11, "Süd", "Station", "Basin"),
        (11, "Süd ", "Station", None),
        (12, None, None, None),
        (13, "Twice", "Terminal", "Coast"),
        (13, "Twice", "Terminal", "Coast"),
        (None, "Nowhere", "Terminal", "Coast"),
    ]
    return {
        "sensor_emissions": factory.rows(900, factory.reading),
        "asset": [dict(zip(ASSETS.columns, row, strict=True)) for row in assets],
        "site_info": [dict(zip(SITES.columns, row, strict=True)) for row in sites],
        "asset_config_changes": factory.rows(200, factory.config_change),
        "valve_compliance_changes": factory.rows(200, factory.valve_change),
        "alert_history": factory.rows(200, factory.alert),
        "maintenance_record": factory.rows(60, factory.job),
        "calibration_records": factory.rows(120, factory.calibration),
        "daily_weather": factory.rows(120, factory.weather),
        "gas_production": factory.rows(120, factory.production),
        "compliance_regulations": factory.rows(30, factory.regulation),
        "landing_files": factory.landed_files(),
        "asset_restatements": factory.rows(
            20, lambda _: factory.statement(ASSETS, assets, ASSET_IDS)
        ),
        "site_restatements": factory.rows(
            12, lambda _: factory.statement(SITES, sites, SITE_IDS)
        ),
        "change_feed_files": [factory.file_delivery(number) for number in range(40)],
    }
