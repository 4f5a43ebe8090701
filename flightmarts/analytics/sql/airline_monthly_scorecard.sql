-- uses: fact_flights, dim_airline
WITH months AS (
    SELECT airline_icao, date_trunc('month', scheduled_departure)::DATE AS month_start,
           airline_name, count(*) AS total_flights,
           round(avg(delay_minutes)::DECIMAL(30, 9), 1)::DOUBLE AS avg_delay_min,
           round(avg(if(delay_minutes <= 15, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE AS on_time_pct,
           round(avg(if(status = 'cancelled', 100, 0))::DECIMAL(30, 9), 2)::DOUBLE
               AS cancellation_pct
    FROM fact_flights JOIN dim_airline USING (airline_icao)
    WHERE scheduled_departure IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY on_time_pct DESC))::INT AS month_rank
FROM months
