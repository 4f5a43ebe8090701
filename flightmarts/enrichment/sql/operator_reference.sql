WITH holders AS (
    SELECT upper(icao) AS operator_code,
           coalesce(nullif(nullif(operator_name, '\N'), '-'), '') AS operator_name,
           coalesce(nullif(nullif(country, '\N'), '-'), '') AS operator_country,
           coalesce(nullif(nullif(radio_callsign, '\N'), '-'), '') AS radio_callsign
    FROM operator_records
    WHERE icao NOT IN ('', '-', 'N/A', 'NA', '\N')
    QUALIFY row_number() OVER (PARTITION BY upper(icao) ORDER BY line_no DESC) = 1
), hinted AS (
    SELECT *, (SELECT list(list_name) FROM code_lists
               WHERE contains(lower(operator_name || ' ' || radio_callsign), code)) AS hints
    FROM holders
)
SELECT * EXCLUDE (hints),
       CASE WHEN list_contains(hints, 'operator_hint_military') THEN 'military'
            WHEN list_contains(hints, 'operator_hint_cargo') THEN 'cargo'
            WHEN list_contains(hints, 'operator_hint_government') THEN 'government'
            ELSE 'passenger' END AS operator_category
FROM hinted
