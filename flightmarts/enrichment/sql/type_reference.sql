WITH decoded AS (
    SELECT *, regexp_extract(designator, '^\s*([LHGSAT])(\d{0,9})([PTJE]?)\s*$',
                             ['frame', 'engines', 'power']) AS part,
           (SELECT list(list_name) FROM code_lists WHERE contains(lower(type_name), code)) AS hints
    FROM aircraft_types
)
SELECT type_code, type_name,
       CASE part.frame WHEN 'L' THEN 'landplane' WHEN 'H' THEN 'helicopter'
           WHEN 'G' THEN 'gyrocopter' WHEN 'S' THEN 'seaplane' WHEN 'A' THEN 'amphibian'
           WHEN 'T' THEN 'tiltrotor' ELSE 'unknown' END AS airframe,
       try_cast(part.engines AS INT) AS engines,
       CASE part.power WHEN 'P' THEN 'piston' WHEN 'T' THEN 'turboprop' WHEN 'J' THEN 'jet'
           WHEN 'E' THEN 'electric' END AS engine_type,
       wake_category,
       CASE WHEN list_contains(hints, 'type_hint_military') THEN 'military'
            WHEN list_contains(hints, 'type_hint_drone') THEN 'drone'
            WHEN list_contains(hints, 'type_hint_glider') THEN 'glider'
            WHEN regexp_full_match(upper(type_code), '[A-Z]{1,2}[0-9]{2,3}F') THEN 'cargo'
            WHEN list_contains(hints, 'type_hint_business') THEN 'business'
            ELSE '' END AS type_category
FROM decoded
