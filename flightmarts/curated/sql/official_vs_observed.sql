-- uses: curated_flights, curated_official
SELECT airport AS airport_icao, try_cast(period[1:4] AS INT) AS year,
       try_cast(period[6:7] AS INT) AS month, passengers AS official_passengers,
       (SELECT nullif(count(*), 0) FROM curated_flights f
        WHERE curated_table = 'fact_flights' AND departure_icao = airport
          AND strftime(f.partition_date, '%Y-%m') = period) AS observed_flights
FROM curated_official
WHERE airport IS NOT NULL AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
