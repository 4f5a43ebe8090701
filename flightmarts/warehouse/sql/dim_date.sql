SELECT d::DATE AS calendar_date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       isodow(d)::INT AS day_of_week, quarter(d)::INT AS quarter, isodow(d) > 5 AS is_weekend,
       monthname(d) AS month_name
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', max(collected_at), INTERVAL 1 DAY)) AS d
      FROM flight_reports)
