SELECT trim(airport_icao, ' ') AS airport, trim(report_month, ' ') AS period, passengers,
       collected_at::DATE AS partition_date
FROM official_passengers
QUALIFY row_number() OVER (PARTITION BY airport, period ORDER BY collected_at DESC, seq DESC) = 1
