-- uses: silver_airports
WITH equipped AS (
    SELECT DISTINCT airport_icao, r.airport_type, r.scheduled_service,
           coalesce(runways, []) AS runways, freqs, navaids
    FROM silver_airports JOIN airport_records r USING (seq)
), scored AS (
    SELECT airport_icao, airport_type, len(runways)::INT AS runway_count,
           coalesce(list_max([try_cast(r.length_ft AS INT) FOR r IN runways
                              IF regexp_full_match(r.length_ft, '\d{1,9}')]), 0) AS longest_runway_ft,
           CASE airport_type WHEN 'large_airport' THEN 100 WHEN 'medium_airport' THEN 50
                             WHEN 'small_airport' THEN 10 ELSE 0 END
           + if(scheduled_service = 'yes', 50, 0)
           + if(list_bool_or([coalesce(r.le_ils, r.he_ils) IS NOT NULL FOR r IN runways]), 40, 0)
           + if(list_bool_or([regexp_matches(upper(r.surface), 'ASP|CON') FOR r IN runways]), 20, 0)
           + if(list_bool_or([r.lighted = '1' FOR r IN runways]), 20, 0)
           + 2 * coalesce(len(freqs), 0) + 5 * coalesce(len(navaids), 0) AS points
    FROM equipped
)
SELECT airport_icao, runway_count, longest_runway_ft,
       (points + 10 * runway_count + 5 * (longest_runway_ft // 1000))::INT AS score,
       CASE WHEN airport_type = 'large_airport' THEN row_number() OVER (
           PARTITION BY airport_type ORDER BY score DESC, airport_icao) END::INT AS hub_rank
FROM scored
