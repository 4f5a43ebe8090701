"""Schema definitions for the raw tables and message bus records.

In the logs, ``seq`` is the arrival sequence number and ``collected_at`` is the collection
timestamp in UTC. Delivery is at-least-once, and rows with the same ``seq`` are duplicates.
Provider timestamps are stored as strings because some are malformed.
"""

POSITION_RECORD_SCHEMA = """
    icao24 string, callsign string, registration string, aircraft_type string, category string,
    latitude double, longitude double, altitude double, velocity double, heading double,
    vertical_rate double, on_ground boolean, squawk string, emergency string, data_source string
"""

FLIGHT_RECORD_SCHEMA = """
    flight_id string, callsign string, icao24 string, registration string, airline_icao string,
    airline_name string, departure_icao string, departure_iata string, arrival_icao string,
    arrival_iata string, scheduled_departure string, scheduled_arrival string,
    actual_departure string, actual_arrival string, status string, delay_minutes double,
    cancelled boolean, data_source string, ingestion_date string
"""

WEATHER_RECORD_SCHEMA = """
    station_icao string, observed_at string, temperature_c double, dewpoint_c double,
    humidity_pct double, wind_speed_ms double, wind_dir_deg string, gust_kt double,
    visibility_m string, pressure_hpa double, weather_condition string, flight_category string,
    raw_metar string, data_source string, ingestion_date string
"""

# JSON payload schema for each dataset on the bus.
BUS_RECORD_SCHEMAS = {
    "flights": FLIGHT_RECORD_SCHEMA,
    "positions": POSITION_RECORD_SCHEMA,
    "weather": WEATHER_RECORD_SCHEMA,
    "weather_forecast": """
        station_icao string, valid_at string, is_forecast boolean, temperature_c double,
        precipitation_mm double, wind_speed_ms double, weather_code int
    """,
    "weather_taf": """
        station_icao string, issue_time string, valid_from bigint, valid_to bigint, raw_taf string
    """,
    "fuel": "price_date string, region string, currency string, price_per_litre double",
    "holidays": "country string, holiday_date string, holiday_name string",
    "airports": "icao string, iata string, airport_name string, latitude double, longitude double",
    "routes": "airline string, origin string, destination string, stops int, equipment string",
    "aircraft": "type_icao string, manufacturer string, capacity int, range_km int",
    "emissions": "aircraft_type string, co2_kg_per_hour double",
}

LOG_METADATA_SCHEMA = "seq bigint, collected_at timestamp_ntz"

_LANDING_AID_TYPE = "struct<freq: double, course: int>"

RAW_TABLE_SCHEMAS = {
    "position_reports": f"{LOG_METADATA_SCHEMA}, {POSITION_RECORD_SCHEMA}",
    "flight_reports": f"{LOG_METADATA_SCHEMA}, {FLIGHT_RECORD_SCHEMA}",
    "weather_reports": f"{LOG_METADATA_SCHEMA}, {WEATHER_RECORD_SCHEMA}",
    "route_records": f"{LOG_METADATA_SCHEMA}, {BUS_RECORD_SCHEMAS['routes']}",
    "notice_reports": f"""
        {LOG_METADATA_SCHEMA}, notam_id string, icao_location string, message string, qualification string,
        valid_from string, valid_to string
    """,
    "bus_messages": f"{LOG_METADATA_SCHEMA}, topic string, msg_key string, payload string",
    "official_passengers": f"""
        {LOG_METADATA_SCHEMA}, airport_icao string, report_month string, passengers bigint
    """,
    "airport_records": f"""
        {LOG_METADATA_SCHEMA}, icao string, ident string, airport_name string, airport_type string,
        latitude_deg double, latitude double, longitude_deg double, longitude double,
        elevation_ft double, iso_country string, country string, municipality string, city string,
        iata_code string, iata string, scheduled_service string,
        runways array<struct<id: bigint, length_ft: string, surface: string, lighted: string,
                             le_ils: {_LANDING_AID_TYPE}, he_ils: {_LANDING_AID_TYPE}>>,
        freqs array<struct<id: bigint, kind: string, frequency_mhz: double>>,
        navaids array<struct<id: bigint, ident: string, kind: string, frequency_khz: int>>,
        station struct<icao_code: string, distance_km: double>
    """,
    "provider_payloads": """
        payload_id bigint, feed string, subject string, body string, collected_at timestamp_ntz
    """,
    "aircraft_types": """
        type_code string, type_name string, designator string, wake_category string,
        manufacturer string, family string, engine string, capacity int, range_km int,
        fuel_burn_liters_per_hour double, ground_flow double, flow_grid array<double>
    """,
    "operator_records": """
        line_no bigint, icao string, operator_name string, radio_callsign string, country string
    """,
    "code_lists": "list_name string, code string, meaning string",
}
