"""Small synthetic raw tables for testing edge cases.

Values are sampled from short lists of typical, boundary and malformed values to produce duplicate
keys, sort ties and null inputs for every rule. The date range includes a daylight-saving change.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa

from tests.support import at, raw_table

NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

AIRPORT_COORDINATES = {
    "EAAA": (50.0, 8.0),
    "EBBB": (50.25, 8.25),
    "ECCC": (51.0, 9.0),
    "EDDD": (50.0, 8.0),
    "BFAR": (64.0, -22.0),
    "BSOU": (-33.9, 18.6),
    "EWST": (10.0, 179.9),
    "EEST": (10.0, -179.9),
    "EBAD": (95.0, 8.0),
    "ENAN": (math.nan, 8.0),
}
AIRPORTS = (
    *AIRPORT_COORDINATES,
    *["EAAA", "EBBB"] * 6,
    "LXXX",
    "KXXX",
    "eaaa",
    " EAAA",
    "",
    None,
)
CALLSIGNS = (
    "PAX1",
    "PAX1",
    "pax1\t",
    "PAX2",
    " BOX7",
    "ARM9",
    "GOV3",
    "QABC",
    "Z9",
    " ",
    "",
    None,
)
ICAO24_ADDRESSES = (
    "000001",
    "000001",
    "7f00aa",
    "7F00AA",
    " ae1234",
    "43C001",
    "",
    None,
)
AIRCRAFT_TYPE_CODES = (
    "J200",
    "j200",
    " J200",
    "P100",
    "H300",
    "B77F",
    "G400",
    "M500",
    "gnd",
    "GYRO",
    "??",
    None,
)
CATEGORIES = ("A1", "a3 ", "A5", "A7", "B1", "B2", "B3", "B6", "C2", "Z9", *[None] * 8)
STATUSES = (
    *["landed"] * 6,
    " Landed\t",
    "cancelled",
    "EN_ROUTE",
    "en route",
    "odd",
    "",
    None,
)
VISIBILITIES = ("9999", "3000", "2999.5", "0", "-1", "6+", "1e3", "5\n", None)
MALFORMED_TIMESTAMPS = (
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "30/03/2025 10:00",
    "2025-03-30 10:00:00",
    None,
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "42",
    "keep-alive",
    '{"error":"quota"}',
    "[{}]",
    "{}",
)

CODE_DESCRIPTIONS = {"EA": "XA", "BF": "XF", "0": "Cloudless", "61": "Gentle rain"}
CODE_LISTS = {
    "region_prefix": ["EA", "EB", "BF"],
    "weather_code": ["0", "3", "61"],
    "military_callsign": ["WAR"],
    "cargo_callsign": ["Z9"],
    "airline_callsign": ["QAB"],
    "helicopter_type": ["??"],
    "business_type": ["P101"],
    "operator_hint_military": ["r.d.f."],
    "operator_hint_cargo": ["crate"],
    "operator_hint_government": ["land office"],
    "type_hint_military": ["lancer (mk"],
    "type_hint_glider": ["sg-"],
}


def build_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build all raw tables. Log tables are shuffled and contain some duplicate rows."""
    generator = _RecordGenerator(seed)
    log_specs = {
        "position_reports": (generator.position, 400),
        "flight_reports": (generator.flight, 500),
        "weather_reports": (generator.observation, 500),
        "notice_reports": (generator.notice, 60),
        "bus_messages": (generator.message, 400),
        "airport_records": (generator.airport, 60),
        "route_records": (generator.route, 80),
        "official_passengers": (generator.official, 80),
    }
    log_tables = {
        name: raw_table(name, generator.log(*spec)) for name, spec in log_specs.items()
    }
    rows_by_table = {
        "provider_payloads": [generator.response() for _ in range(150)],
        "aircraft_types": _build_aircraft_types(),
        "operator_records": _build_operators(),
        "code_lists": [
            {"list_name": name, "code": code, "meaning": CODE_DESCRIPTIONS.get(code)}
            for name, codes in CODE_LISTS.items()
            for code in codes
        ],
    }
    return log_tables | {
        name: raw_table(name, rows) for name, rows in rows_by_table.items()
    }


def _build_aircraft_types() -> list[dict]:
    flow_grid = [100.25 + i for i in range(108)]
    columns = "type_code type_name designator capacity fuel_burn_liters_per_hour flow_grid".split()
    rows = [
        ("J200", "Jet 200", "L2J", 180, 2500.0, flow_grid),
        ("P100", None, " L1P\t", 0, math.nan, [None, math.inf, *flow_grid[:50]]),
        ("H300", "Rotor", "H", None, 625.0, None),
        ("B77F", 'Big "box"', "L2j", 2, 9375.0, []),
        ("G400", "SG-4", "L0-", 1, None, None),
        ("M500", "Lancer (Mk 2)", None, -1, math.inf, flow_grid),
    ]
    return [
        {
            "manufacturer": "Maker",
            "ground_flow": row[4] and 90.05,
            **dict(zip(columns, row)),
        }
        for row in rows
    ]


def _build_operators() -> list[dict]:
    rows = [
        ("PAX", "Old Crates", "OLD"),
        ("pax", "Pax Air", "\\N"),
        ("BOX", "-", "BIGCRATES"),
        ("ARM", "The R.D.F.", None),
        ("GOV", "State Land", "Office"),
        ("N/A", "Nobody", "-"),
        (" ZZZ", "rxdxfx", ""),
        (None, "Nobody", ""),
    ]
    columns = ("icao", "operator_name", "radio_callsign")
    return [
        {"line_no": line_no, **dict(zip(columns, row))}
        for line_no, row in enumerate(rows)
    ]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.15 else default

    def some(self, factory: Callable[[], Any]) -> list:
        return [self.rarely(factory(), None) for _ in range(self.random.randrange(5))]

    def stamp(self) -> datetime:
        """Sample a timestamp from a four-day range, with extra weight on the last two minutes."""
        timestamp = at(hours=self.random.randrange(0, 96, 2), minutes=30)
        return self.rarely(
            timestamp, *(at(96, seconds=-age) for age in (0, 0.25, 45, 120, 120.5))
        )

    def time_text(self) -> str | None:
        timestamp = at(minutes=30 * self.random.randrange(40, 200))
        iso_strings = (
            f"{timestamp:%Y-%m-%dT%H:%M:%S}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}+00:00",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
            f"{timestamp - timedelta(minutes=30):%Y-%m-%dT%H:%M:%S}-00:30",
            f"{timestamp + timedelta(hours=2):%Y-%m-%dT%H:%M}:03.5+02:00",
        )
        return self.rarely(
            self.pick(*iso_strings),
            f"{timestamp:%F}",
            f" {iso_strings[0]}",
            *MALFORMED_TIMESTAMPS,
        )

    def number(self, *options: float) -> float | None:
        return self.rarely(float(self.pick(*options)), *NULL_AND_NON_FINITE_VALUES)

    def log(self, factory: Callable[[], dict], num_rows: int) -> list[dict]:
        rows = [
            {"seq": 3 * seq, "collected_at": self.stamp(), **factory()}
            for seq in range(num_rows)
        ]
        rows += self.random.sample(rows, num_rows // 10)
        self.random.shuffle(rows)
        return rows

    def json_text(self, document: Any) -> str | None:
        text = json.dumps(self.thinned(document))
        return self.rarely(
            text, text[: len(text) // 2], f"{text} trailing", *MALFORMED_PAYLOADS
        )

    def thinned(self, value: Any) -> Any:
        """Drop a few fields at random and null out non-finite floats, which are invalid in JSON."""
        if isinstance(value, dict):
            retained_keys = (key for key in value if self.random.random() < 0.97)
            return {key: self.thinned(value[key]) for key in retained_keys}
        if isinstance(value, list):
            return [self.thinned(item) for item in value]
        return None if isinstance(value, float) and not math.isfinite(value) else value

    def position(self) -> dict:
        latitude, longitude = AIRPORT_COORDINATES[
            self.rarely(self.pick("EAAA", "EAAA", "ECCC"), *AIRPORT_COORDINATES)
        ]
        return {
            "icao24": self.pick(
                *ICAO24_ADDRESSES, *(f"c0000{digit}" for digit in range(10))
            ),
            "callsign": self.pick(*CALLSIGNS),
            "registration": self.pick("Q-ABC", "q-abc", None),
            "aircraft_type": self.pick(*AIRCRAFT_TYPE_CODES),
            "category": self.pick(*CATEGORIES),
            "latitude": self.number(latitude, latitude + 0.1, latitude - 0.3),
            "longitude": self.number(longitude, longitude + 0.5, longitude - 0.05),
            "altitude": self.number(
                0, 1000, 2500, 2500.5, 12_000, 38_000, 118_000, -50
            ),
            "velocity": self.number(0, 200, 200.5, 480, -5),
            "heading": self.number(0, 90, 225),
            "vertical_rate": self.number(0, 500, -750, -750, -3000, 751),
            "on_ground": self.rarely(False, True, None),
            "squawk": self.rarely("1000", "7500", "7600", "7700", "7700 ", None),
            "emergency": self.rarely("none", "minimum_fuel", "None", "", None),
            "data_source": self.pick("adsb", "states"),
        }

    def flight(self) -> dict:
        time_fields = (
            "scheduled_departure",
            "scheduled_arrival",
            "actual_departure",
            "actual_arrival",
        )
        return {
            "flight_id": self.rarely(
                f"f{self.random.randrange(250)}", "F1", " f1", "é", "", None
            ),
            "callsign": self.pick(*CALLSIGNS),
            "registration": self.rarely(self.pick("Q-A", "Q-B"), "", None),
            "airline_icao": self.pick("PAX", "PAX", "BOX", "pax", "", None),
            "airline_name": self.pick("Pax Air", 'Pax, "the new"\nAir', "", None),
            "departure_icao": self.pick(*AIRPORTS),
            "arrival_icao": self.pick(*AIRPORTS),
            **{field: self.time_text() for field in time_fields},
            "status": self.pick(*STATUSES),
            "delay_minutes": self.number(-5, 0, 15, 15.5, 30, 31, 60, 180, 240, 1441),
            "cancelled": self.pick(True, False, None),
            "data_source": self.rarely(
                "schedule", "movement", "movement", " schedule", "other"
            ),
            "ingestion_date": self.pick(
                None, None, "2025-03-31", "2025-04-31", "2025-5-1", ""
            ),
        }

    def observation(self) -> dict:
        return {
            "station_icao": self.pick(*AIRPORTS),
            "observed_at": self.time_text(),
            "temperature_c": self.number(-80, 3.5, 12, 12, 60, 60.5),
            "humidity_pct": self.number(0, 55, 100, 101),
            "wind_speed_ms": self.number(0, 5.5, 13.9, 13.9, 101, -1),
            "visibility_m": self.pick(*VISIBILITIES),
            "pressure_hpa": self.number(800, 1013, 1013, 29.92),
            "weather_condition": self.pick(
                "Rain", "Fog", "fog", " Fog", "VFR", "", None
            ),
            "flight_category": self.pick("VFR", "IFR", "unknown", None),
            "data_source": "metar",
            "ingestion_date": self.pick(None, "2025-03-30", "soon"),
        }

    def notice(self) -> dict:
        messages = (
            "rwy 09\nclsd",
            "TWY closed",
            "RWY open",
            "service",
            "✈️" * 400 + " bird",
            None,
        )
        return {
            "notam_id": self.rarely(f"n{self.random.randrange(30)}", "", None),
            "icao_location": self.pick(*AIRPORTS),
            "message": self.pick(*messages),
            "valid_from": self.time_text(),
            "valid_to": self.rarely(self.time_text(), "PERM"),
        }

    def airport(self) -> dict:
        code = self.pick(*AIRPORT_COORDINATES)
        suffix = self.pick("_deg", "")

        def generate_runway() -> dict:
            return {
                "id": self.pick(1, 2, 3, 4, None),
                "length_ft": self.pick(
                    "999", "12000", "4100 ft", "1234567890", "", None
                ),
                "surface": self.pick("asphalt", "CON", "grass", None),
                "lighted": self.pick("1", "0", None),
                "he_ils": self.pick({"freq": None}, None, None),
            }

        return {
            "icao": self.pick(code, code, "", None),
            "ident": self.rarely(code, "", None),
            "airport_name": self.rarely(f"{code} Field", "Renamed", "", None),
            "airport_type": self.rarely("large_airport", "small_airport", None),
            f"latitude{suffix}": AIRPORT_COORDINATES[code][0],
            f"longitude{suffix}": AIRPORT_COORDINATES[code][1],
            "iso_country": self.rarely("XA", "", None),
            "country": self.pick("XB", "", None),
            "iata_code": self.rarely(code[1:], "aaa", " BBB", "", None),
            "runways": self.rarely(self.some(generate_runway), None),
            "freqs": self.some(
                lambda: {"id": self.pick(1, 2), "frequency_mhz": self.number(118)}
            ),
            "navaids": self.some(
                lambda: {"id": self.pick(7, None), "kind": self.pick("A", "B")}
            ),
            "station": self.pick(
                {"icao_code": code}, {"icao_code": ""}, {"distance_km": 2}, None
            ),
        }

    def route(self) -> dict:
        return {
            "airline": self.pick("PAX", "BOX", "", None),
            "origin": self.pick(*AIRPORTS),
            "destination": self.pick(*AIRPORTS),
            "stops": self.pick(0, 1, None),
            "equipment": self.pick("J200", "B77F", "J200 B77F", None),
        }

    def official(self) -> dict:
        months = ("2024-01", "2024-02", "2024-12", "2025-01", "2025-02")
        return {
            "airport_icao": self.pick(*AIRPORTS),
            "report_month": self.rarely(
                self.pick(*months), "2025-13", "2025-Q1", " 2025-03", None
            ),
            "passengers": self.pick(0, 100, 100, 2500, None),
        }

    def message(self) -> dict:
        station = {"station_icao": self.pick(*AIRPORTS)}
        forecast = {
            **station,
            "valid_at": self.time_text(),
            "is_forecast": self.pick(True, True, False, "true", None),
            "temperature_c": self.rarely(self.number(4, 60, 61), "4"),
            "weather_code": self.pick(0, 61, "3", None),
        }
        taf = {
            **station,
            "issue_time": self.time_text(),
            "raw_taf": self.pick("TAF", "TAF", None),
        }
        fuel = {
            "price_date": self.pick(
                "2025-03-30", "2025-03-31", "2025-02-30", "2025-4-1", None
            ),
            "region": self.pick("XA", "XB", "", None),
            "price_per_litre": self.pick(1.03, 2, "1.5", None),
        }
        fleet = {
            "type_icao": self.pick(*AIRCRAFT_TYPE_CODES),
            "manufacturer": "M",
            "capacity": self.pick(0, 9),
        }
        holiday = {
            "country": "XA",
            "holiday_date": self.pick("a:b", 5),
            "holiday_name": "Feast",
        }
        emission = {
            "aircraft_type": self.pick(*AIRCRAFT_TYPE_CODES),
            "co2_kg_per_hour": self.number(900),
        }
        topic, kind, record = self.pick(
            *[("flights", None, self.flight())] * 4,
            ("positions", None, self.position()),
            (self.pick("weather", "metar"), "metar", self.observation()),
            (self.pick("weather", "forecast"), "forecast", forecast),
            (self.pick("weather", "taf"), "taf", {**taf, "valid_from": 1_743_300_000}),
            ("fuel", None, fuel),
            ("reference", "route", self.route()),
            ("reference", *self.pick(("aircraft", fleet), ("holiday", holiday))),
            ("reference", "emission", emission),
            (self.pick("collect-meta", "Flights", "a/b", ""), None, {"rows": 1}),
        )
        return {
            "topic": topic,
            "msg_key": self.pick("a", "A", "b", "", None),
            "payload": self.json_text(
                {"_kind": self.rarely(kind, "TAF", "", None), **record}
            ),
        }

    def response(self) -> dict:
        collected_at = self.stamp()
        array_payloads = {
            "adsb": {"ac": self.some(self.adsb_aircraft)},
            "states": {"states": self.some(self.state_vector)},
            "metar": self.some(self.airport_report),
            "schedules": {"response": self.some(self.timetable_entry)},
            **{
                feed: self.some(self.movement)
                for feed in ("movements", "departures", "arrivals")
            },
        }
        city_weather = {
            "dt": self.pick(1_743_301_800, None),
            "main": {"temp": "7.5"},
            "weather": [],
        }
        payloads = array_payloads | {
            "city_weather": city_weather,
            "forecast": self.forecast(collected_at),
            "cube": self.cube(),
        }
        feed = self.pick(*payloads, "adsb", "states", "airports_csv", "routes_csv")
        body = (
            self.json_text(payloads[feed]) if feed in payloads else self.csv_file(feed)
        )
        subject = self.pick("EAAA", "eaaa", "", None)
        return {
            "feed": feed,
            "subject": subject,
            "body": body,
            "collected_at": collected_at,
        }

    def adsb_aircraft(self) -> Any:
        aircraft = {
            "hex": self.pick(*ICAO24_ADDRESSES),
            "flight": self.pick(*CALLSIGNS),
            "t": self.pick(*AIRCRAFT_TYPE_CODES),
            "lat": self.rarely(50.01, "50.2", "north", None),
            "lon": 8,
            "alt_baro": self.pick(0, "ground", 3000, None),
            "alt_geom": self.pick(0, 3100, None),
            "gs": self.pick(250, "250", True),
            "track": self.pick(0, 90),
            "ground": self.pick(True, False, "true", None),
        }
        return self.rarely(aircraft, 5, "text")

    def state_vector(self) -> list:
        coordinates = [self.pick(8.0, 32, 32.5, "8", None), self.pick(50.0, 35, 34.9)]
        motion = [self.pick(True, False, None), 226.3, 90, self.pick(-0.001, 10, None)]
        vector = [
            self.pick(*ICAO24_ADDRESSES),
            self.pick(*CALLSIGNS),
            "XA",
            0,
            0,
            *coordinates,
        ]
        vector += [self.pick(1000.5, None), *motion, None, 1030.0, "0647"]
        return self.rarely(vector, vector[:7], vector[:3])

    def airport_report(self) -> dict:
        return {
            "icaoId": self.pick(*AIRPORTS),
            "reportTime": self.pick(self.time_text(), "", None),
            "obsTime": 1_743_301_800,
            "lat": self.rarely(50, None),
            "temp": self.pick(4, -0.5, None),
            "wspd": self.pick(0, 13, None),
            "visib": self.pick("6+", "1/2", 2.5, 10, None),
            "fltCat": self.pick("VFR", "", None),
            "cover": "FEW",
        }

    def timetable_entry(self) -> dict:
        time_values = (
            "2025-03-30 02:30",
            "2025-03-30T04:00:30",
            "2025-03-31 24:00",
            "soon",
            "",
            None,
        )
        time_fields = (
            "dep_time_utc",
            "dep_time",
            "arr_time_utc",
            "dep_actual_utc",
            "arr_actual_utc",
        )
        return {
            "flight_icao": self.pick(*CALLSIGNS),
            "flight_iata": self.pick("PX1", None),
            "dep_icao": self.pick(*AIRPORTS),
            "arr_icao": self.pick("ebbb", "", None),
            "arr_iata": self.pick("AAA", " bbb", "???", "", None),
            **{field: self.pick(*time_values) for field in time_fields},
            "status": self.pick(" Active", "landed", "cancelled", "incident", None),
            "delayed": self.pick(-3, 20, None),
            "arr_delayed": self.pick(-9, "45", None),
        }

    def movement(self) -> dict:
        return {
            "icao24": self.pick(*ICAO24_ADDRESSES),
            "callsign": self.pick(*CALLSIGNS),
            "firstSeen": self.pick(1_743_301_800, 0, None),
            "lastSeen": self.pick(1_743_309_000, 0, None),
            "estDepartureAirport": self.pick("EAAA", "", None),
            "estArrivalAirport": self.pick("EBBB", "", None),
        }

    def forecast(self, collected_at: datetime) -> dict:
        hours = (
            collected_at + timedelta(hours=offset) for offset in (-2, -1, 0, 24, 25)
        )
        times = [self.rarely(f"{hour:%Y-%m-%dT%H:%M}", "later", None) for hour in hours]
        current = {
            "time": self.pick(times[2], "now"),
            "temperature_2m": 3,
            "weather_code": 61,
        }
        hourly = {
            "time": times,
            "temperature_2m": [1, "2", None],
            "weather_code": [0, 3, 4] * 2,
        }
        return {
            "current": self.pick(current, current, {}, {"other": 1}, None),
            "hourly": hourly,
        }

    def cube(self) -> dict:
        codes_by_dimension = {
            "unit": ["PAS", "SEAT"],
            "rep_airp": ["XA_EAAA", "xa_ebbb", "XA_TOTAL", "ECCC"],
            "time": ["2025-01", "2025-02", "2025-Q1"],
        }
        names = self.random.sample(list(codes_by_dimension), len(codes_by_dimension))
        dimensions = {}
        for name, codes in codes_by_dimension.items():
            index_by_code = {
                code: codes.index(code) for code in sorted(codes, reverse=True)
            }
            dimensions[name] = {"category": {"index": self.pick(codes, index_by_code)}}
        values = {
            str(cell): self.pick(cell, 7.9, "120", ":", None) for cell in range(25)
        }
        sizes = [len(codes_by_dimension[name]) for name in names]
        return {"id": names, "size": sizes, "dimension": dimensions, "value": values}

    def csv_file(self, feed: str) -> str | None:
        lines = {
            "airports_csv": (
                '1,"Old ""Meadow"", North",Tønsvik,X,\\N,EA01,50.5,-8,-12.9,1,E,\\N,airport,',
                '2,Back\\slash,"",X,,"EB02",,1e3,\\N,1,E,\\N,airport,made-up,extra',
                "3,Abroad,City,X,ABR,KX03,1,2,3,1,E,\\N,airport,made-up",
                '4,"Short, by one",City,X,SHO,EA04,1,2,3,1,E,\\N,airport',
            ),
            "routes_csv": (
                'PAX,1, aaa,2,"BBB",3,Y, 2,J200 B77F ',
                "BOX,1,\\N,2,eccc,3,,\\N,",
                "BOX,1,XXX,2,YYY,3,,0,J200",
                "PAX,1,AAA,2,BBB,3,Y,0",
            ),
        }[feed]
        body = self.pick("\n", "\r\n").join(self.pick(*lines, "") for _ in range(6))
        return self.rarely(body, None)
