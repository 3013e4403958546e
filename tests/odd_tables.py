"""Generate a small transit database covering a wide range of edge cases.

All rows, payloads and corrupted lines are synthetic. They include nulls in every non-key column,
NaN, extreme numbers and dates, tied and fractional timestamps, a skewed vehicle ID, stops at the
pole and across the antimeridian, duplicate responses, and arrays serialized as single objects.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from kerbside.sources.export import EXPORT_FIELDS
from tests.support import write_tables

AGENCY = "orvale"
NAN = float("nan")
ROUTE_TAGS = ["7", "07", "40", "100", "X1", "9" * 19]
EXTREME_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime.max,
]
VEHICLE_IDS = ["hot", "1", "01", "v_1", "V", "é", "None", ""]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    return write_tables(folder, **_EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        self.paths = {
            (route, f"{route}_{direction_index}"): path[:: 1 - 2 * direction_index]
            for route in ROUTE_TAGS
            for path in [self.path()]
            for direction_index in (0, 1)
        }
        readings = self.readings(datetime(2024, 1, 22), days=9, trips=90)
        validation_readings = [
            self.jitter(row) for row in readings if row["id"] in ("hot", "1")
        ][::2]
        polled_readings = (
            self.readings(datetime(2024, 1, 30), days=2, trips=24) + readings[-60:]
        )
        vehicles = [
            {
                "id": id_,
                "last_seen_active": self.time(datetime(2024, 1, 24), 6),
                **self.agency(),
            }
            for id_ in VEHICLE_IDS[:-1]
        ]
        return {
            "agencies": [{"id": 9, "tag": "other"}, {"id": 5, "tag": AGENCY}],
            "routes": self.spoil(
                "tag", map(self.route, [*ROUTE_TAGS, "retired", "None"])
            ),
            "directions": self.spoil("tag", self.directions()),
            "stops": self.spoil("stop_key", self.stops()),
            "schedules": self.spoil("schedule_key", self.schedules()),
            "vehicles": self.spoil("id", vehicles),
            "vehicles_validation": [
                {"id": "hot"},
                {"id": " 1"},
                {"id": "V", "agency_tag": "X"},
            ],
            "vehicle_locations": self.spoil("reading_key", readings),
            "vehicle_locations_validation": self.spoil(
                "reading_key", validation_readings
            ),
            "feed_responses": self.responses(polled_readings),
            "location_export_lines": self.export(
                self.readings(datetime(2024, 1, 21), 2, 8)
            ),
            "storage_files": self.spoil("file_path", map(self.file, range(40))),
            "passenger_counts": self.spoil(
                "count_id", map(self.passenger_count, range(200))
            ),
            "disruption_log": self.spoil(
                "entry_id", map(self.call, enumerate(readings[::9]))
            ),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def sometimes(self, probability: float, choices: list, otherwise):
        return self.random.choice(choices) if self.chance(probability) else otherwise

    def agency(self) -> dict:
        return {"agency_tag": "other" if self.chance(0.06) else AGENCY}

    def time(self, start: datetime, days: int) -> datetime:
        hour = self.random.choice([2, 7, 7, 7, 12, 16, 23])
        minute = self.random.randrange(60)
        return start + timedelta(
            days=self.random.randrange(days), hours=hour, minutes=minute
        )

    def spoil(self, key: str, rows) -> list[dict]:
        """Deduplicate rows by key, inject missing or invalid non-key values, and shuffle."""

        def corrupt_value(value):
            if isinstance(value, float):
                return self.random.choice([None, NAN, 0.0, 91.0, float("inf")])
            if isinstance(value, datetime):
                return self.sometimes(0.5, EXTREME_TIMESTAMPS, otherwise=None)
            if type(value) is int:
                return self.random.choice([None, 2**31 - 1, -(2**31)])
            return (
                self.random.choice([None, "None", "nan"])
                if isinstance(value, str)
                else None
            )

        corrupted_rows = [
            {
                name: corrupt_value(v) if name != key and self.chance(0.02) else v
                for name, v in row.items()
            }
            for row in {row[key]: row for row in rows}.values()
        ]
        self.random.shuffle(corrupted_rows)
        return corrupted_rows

    def path(self) -> list[dict]:
        """Generate a random walk from the central stop on a street grid with 55 to 90 m spacing."""
        x = y = 0
        stops = []
        for _ in range(9):
            tag = f"{5000 + 100 * x + y}" + self.random.choice(
                ["", "", "", "_IB", "_OB_ar"]
            )
            stops.append({"tag": tag, "lat": 38.5 + y / 2048, "lon": -46 + x / 1024})
            x = x + self.random.randint(-1, 4)
            y = y + self.random.randint(-2, 5)
        return stops

    def route(self, tag: str) -> dict:
        bbox = {"latmin": 38.5, "latmax": 38.506, "lonmin": -46.0, "lonmax": -45.99}
        return {"tag": tag, "title": f"{tag}-Line", **bbox, **self.agency()}

    def directions(self) -> list[dict]:
        return [
            {"tag": tag, "title": "Tö", "direction_name": tag[-1], "route_tag": route}
            | self.agency()
            for route, tag in [*self.paths, ("40", "no_stops"), ("unknown", "no_route")]
        ]

    def stops(self) -> list[dict]:
        boundary_coords = [
            (90.0, 0.0),
            (89.9996, 120.0),
            (89.9996, -60.0),
            (0.0, 179.9998),
            (0.0, -180.0),
        ]
        boundary_stops = [
            {"tag": f"far{i}", "lat": lat, "lon": lon}
            for i, (lat, lon) in enumerate(boundary_coords)
        ]
        return [
            stop
            | self.agency()
            | {
                "stop_key": f"{stop['tag']}_{direction}",
                "title": f"Stop {stop['tag']}",
                "lat": stop["lat"] - self.chance(0.05) / 8192,
                "route_tag": route,
                "direction_tag": direction,
                "stop_along_direction": stop_sequence - self.chance(0.06),
            }
            for (route, direction), path in [
                *self.paths.items(),
                (("7", "no_route"), boundary_stops),
            ]
            for stop_sequence, stop in enumerate(path, 1)
        ]

    def schedules(self) -> list[dict]:
        cells = [
            {
                "service_class": service,
                "route_tag": route,
                "direction_name": direction[-1],
                "block_id": f"b{start // 1200 % 2}",
                "stop_tag": stop["tag"],
                "epoch_time": (
                    -1 if self.chance(0.05) else (start + 240 * (i - i // 3)) * 1000
                ),
                "last_extracted": datetime(2024, 1, 10 if self.chance(0.1) else 20),
            }
            for (route, direction), path in self.paths.items()
            for service in ("wkd", "sat", "sun", "holiday")
            for start in (0, 25_200, 26_400, 44_400, 62_400, 85_800, 94_800)
            for i, stop in enumerate(path[::2])
        ]
        return [cell | {"schedule_key": f"7_w_{i:08d}"} for i, cell in enumerate(cells)]

    def readings(self, start: datetime, days: int, trips: int) -> list[dict]:
        rows = []
        for _ in range(trips):
            vehicle = "hot" if self.chance(0.35) else self.random.choice(VEHICLE_IDS)
            choices = list(self.paths.items())
            use_trunk_route = self.chance(0.4)
            (route, direction), path = (
                choices[4] if use_trunk_route else self.random.choice(choices)
            )
            read_time = self.time(start, days)
            is_slow = self.chance(0.15)
            for stop in path:
                for _ in range(12 if self.chance(0.02) else self.random.randint(1, 2)):
                    gap_s = self.sometimes(
                        0.06, [0, 0.5, 599, 599.9, 600], otherwise=60
                    )
                    read_time += timedelta(
                        seconds=gap_s * (4 if is_slow and gap_s == 60 else 1)
                    )
                    row = {
                        "reading_key": f"{vehicle}_{read_time:%Y-%m-%d %H:%M}",
                        "route_tag": route,
                        "predictable": self.chance(0.8),
                        "heading": self.random.choice([-4, 0, 90, 359, 720]),
                        "speed_kmhr": (
                            1 if is_slow else self.random.choice([0, 20, 35, 150, 255])
                        ),
                        "lat": stop["lat"],
                        "lon": stop["lon"],
                        "id": vehicle,
                        "direction_tag": (
                            f"{route}_0" if self.chance(0.05) else direction
                        ),
                        "agency_tag": AGENCY,
                        "read_time": read_time,
                    }
                    if gap_s < 1:
                        row["reading_key"] = f"{self.random.random()}"
                    rows.append(self.jitter(row) if self.chance(0.1) else row)
        return rows

    def jitter(self, reading: dict) -> dict:
        return reading | {"lat": reading["lat"] + self.random.randint(-20, 20) / 4096}

    def responses(self, polled_readings: list[dict]) -> list[dict]:
        def maybe_unwrap(entries: list):
            return entries[0] if len(entries) == 1 and self.chance(0.7) else entries

        def make_entry(**fields) -> dict:
            def encode_value(value):
                if self.chance(0.03):
                    return self.random.choice([None, "", "n/a", "NaN", "1e999"])
                keep_type = isinstance(value, str | list | dict) or self.chance(0.3)
                return value if keep_type else json.dumps(value)

            return {
                name: encode_value(v)
                for name, v in fields.items()
                if not self.chance(0.02)
            }

        def make_route_config(route: str) -> dict:
            route_paths = {
                tag: path
                for (route_tag, tag), path in self.paths.items()
                if route_tag == route
            }
            route_stops = [
                make_entry(**s, title=f"Stop {s['tag']}")
                for p in route_paths.values()
                for s in p
            ]
            directions = [
                make_entry(
                    tag=tag, name="East\n", branch=40, stop=maybe_unwrap(stop_refs)
                )
                for tag, path in list(route_paths.items())[
                    : self.random.choice([1, 2, 2, 2])
                ]
                for stop_refs in [
                    [
                        make_entry(tag=s["tag"])
                        for s in path[: self.random.choice([1, 9, 9])]
                    ]
                ]
            ]
            bbox = {"latMin": 38.5, "latMax": 39, "lonMin": -46.25, "lonMax": -45.5}
            details = make_entry(
                title="“T”",
                **bbox,
                stop=route_stops,
                direction=maybe_unwrap(directions),
            )
            return {"route": details}

        def make_schedule() -> dict:
            def make_entries(factory) -> list | dict:
                return maybe_unwrap(
                    [factory() for _ in range(self.random.randint(0, 3))]
                )

            def make_run() -> dict:
                return make_entry(
                    blockID="b",
                    stop=make_entries(lambda: make_entry(tag=5000, epochTime=-1)),
                )

            return {
                "route": make_entries(
                    lambda: make_entry(
                        scheduleClass="w", title="T", tr=make_entries(make_run)
                    )
                )
            }

        def make_vehicle_report(row: dict, age_s: int) -> dict:
            return make_entry(
                id=row["id"],
                routeTag=row["route_tag"],
                dirTag=row["direction_tag"],
                predictable=row["predictable"],
                heading=row["heading"],
                speedKmHr=row["speed_kmhr"],
                lat=row["lat"],
                lon=row["lon"],
                secsSinceReport=age_s,
            )

        fetches = []
        for hour in (1, 1, 2):
            fetched_at = datetime(2024, 1, 31, hour)
            route_entries = [
                make_entry(tag=tag, title=f"{hour}")
                for tag in [*ROUTE_TAGS[1:], "new", "40"]
            ]
            fetches.append(
                (
                    "routeList",
                    None,
                    None,
                    fetched_at,
                    {"route": [3, *route_entries, None]},
                )
            )
            for route in ROUTE_TAGS:
                fetches.append(
                    ("routeConfig", route, None, fetched_at, make_route_config(route))
                )
                fetches.append(("schedule", route, None, fetched_at, make_schedule()))
            fetches.append(("messages", None, None, fetched_at, {"text": "a\r\nb c"}))
        for row in polled_readings * 2:
            age_s = self.sometimes(
                0.1, [1799, 1800, -3], otherwise=None
            ) or self.random.randrange(3)
            fetched_at = row["read_time"] + timedelta(seconds=age_s, microseconds=1)
            if self.chance(0.8):
                body = {"vehicle": maybe_unwrap([make_vehicle_report(row, age_s)])}
                fetches.append(("vehicleLocation", None, row["id"], fetched_at, body))
            else:
                reports = [
                    make_vehicle_report(row, age_s)
                    for _ in range(self.random.randrange(3))
                ]
                body = {"vehicle": maybe_unwrap(reports)}
                fetches.append(
                    ("vehicleLocations", row["route_tag"], None, fetched_at, body)
                )

        rows = []
        for response_id, (endpoint, route, vehicle, fetched_at, body) in enumerate(
            fetches
        ):
            payload = json.dumps(
                body, ensure_ascii=self.chance(0.5), indent=self.chance(0.2) or None
            )
            invalid_payloads = [
                None,
                "",
                "<html>",
                payload[:-1],
                payload + "}",
                f"[{payload}]",
                '{"Error": null}',
            ]
            payload = self.sometimes(0.05, invalid_payloads, otherwise=payload)
            metadata = {
                "route_tag": route,
                "vehicle_id": vehicle,
                "fetched_at": fetched_at,
            }
            row = {
                "response_id": response_id,
                "endpoint": endpoint,
                "payload": payload,
                **metadata,
            }
            rows += [row | self.agency()] * (3 if self.chance(0.1) else 1)
        self.random.shuffle(rows)
        return rows

    def export(self, readings: list[dict]) -> list[dict]:
        lines = [",".join(EXPORT_FIELDS), "", " ", "#,1"]
        for row in readings + readings[:20]:
            read_time = self.sometimes(
                0.03, EXTREME_TIMESTAMPS, otherwise=row["read_time"]
            )
            row = row | {
                "key": row["reading_key"],
                "read_time": read_time.isoformat(" ", "seconds"),
            }
            edge_cases = [
                "",
                '""',
                "None",
                '"nan"',
                "n/a",
                "1",
                "1.5",
                "inf",
                '"a, ""b"""',
                " x ",
            ]
            fields = [
                self.sometimes(0.05, edge_cases, otherwise=row[name])
                for name in EXPORT_FIELDS
            ]
            field_count = self.sometimes(0.1, [3, 10, 12], otherwise=11)
            lines.append(",".join(map(str, [*fields, ""][:field_count])))
        return [
            {
                "line_id": line_id,
                "file_name": f"_old/part {line_id % 3}.csv",
                "line_text": line,
            }
            for line_id, line in enumerate(lines)
        ]

    def file(self, index: int) -> dict:
        return {
            "file_path": f"file{index}",
            "table_schema": self.random.choice(["transit", "Transit", f"db{index}"]),
            "data_length": self.random.choice([0, 262_144, 52_429, 10**13]),
            "index_length": self.random.choice([0, 0, 0, None]),
        }

    def passenger_count(self, count_id: int) -> dict:
        (_, direction), path = self.random.choice(list(self.paths.items()))
        from_key, to_key = (
            f"{stop['tag']}_{direction}" for stop in self.random.choices(path, k=2)
        )
        return {
            "count_id": count_id,
            "from_stop_key": from_key,
            "to_stop_key": to_key,
            "hour_start": self.time(datetime(2024, 1, 22), 9).replace(minute=0),
            "riders": self.random.randint(-1, 9),
        }

    def call(self, indexed_reading: tuple[int, dict]) -> dict:
        entry_id, reading = indexed_reading
        duration = timedelta(minutes=self.random.choice([-5, 0, 20, 3000]))
        return {
            "entry_id": entry_id,
            "vehicle_id": reading["id"],
            "kind": self.random.choice(
                ["detour", "breakdown", "crawl", "Crawl ", "lost property"]
            ),
            "start_time": reading["read_time"],
            "end_time": reading["read_time"] + duration,
        }
