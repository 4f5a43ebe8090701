-- uses: curated_flights
WITH entrants AS (
    SELECT 'busiest' AS league, airport_icao, count(*) AS flights
    FROM (SELECT unnest([departure_icao, arrival_icao]) AS airport_icao
          FROM curated_flights WHERE curated_table = 'fact_flights')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'most_delayed' AS league, departure_icao AS airport_icao, count(*) AS flights,
           count(delay_minutes) AS flights_with_known_delay,
           round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes
    FROM curated_flights
    WHERE curated_table = 'fact_schedules'
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT league,
       (row_number() OVER (
           PARTITION BY league
           ORDER BY if(league = 'busiest', flights, avg_delay_minutes) DESC NULLS LAST,
                    airport_icao))::INT AS rank,
       * EXCLUDE (league)
FROM entrants
WHERE airport_icao IS NOT NULL
QUALIFY rank <= 20
