-- uses: utc_times
SELECT notam_id, icao_location,
       CASE WHEN regexp_matches(words, 'RWY|RUNWAY') AND regexp_matches(words, 'CLSD|CLOSED')
                THEN 'runway_closure'
            WHEN regexp_matches(words, 'TWY|TAXIWAY') AND regexp_matches(words, 'CLSD|CLOSED')
                THEN 'taxiway_closure'
            WHEN regexp_matches(words, 'NAV|VOR|NDB|ILS') THEN 'navaid'
            WHEN regexp_matches(words, 'OBST|CRANE|TOWER') THEN 'obstacle'
            WHEN regexp_matches(words, 'AIRSPACE|RESTRICTED|PROHIBITED') THEN 'airspace'
            WHEN regexp_matches(words, 'BIRD|FLOCK') THEN 'bird_activity'
            WHEN regexp_matches(words, 'SNOW|ICE|FROST') THEN 'weather'
            ELSE 'other' END AS notam_type,
       left(message, 500) AS message, qualification,
       (SELECT instant FROM utc_times WHERE text = r.valid_from) AS valid_from,
       (SELECT instant FROM utc_times WHERE text = r.valid_to) AS valid_to,
       collected_at, seq
FROM (SELECT *, upper(message) AS words FROM notice_reports) r
WHERE notam_id IS NOT NULL AND icao_location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY notam_id ORDER BY collected_at DESC, seq DESC) = 1
