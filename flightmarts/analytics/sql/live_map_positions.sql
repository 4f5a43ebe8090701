-- uses: live_positions_state, checked_positions
SELECT icao24, callsign, round(latitude::DECIMAL(30, 9), 4)::DOUBLE AS lat,
       round(longitude::DECIMAL(30, 9), 4)::DOUBLE AS lon, round(altitude) AS alt,
       round(COLUMNS(['velocity', 'heading', 'vertical_rate'])::DECIMAL(30, 9), 1)::DOUBLE,
       data_source, collected_at AS updated_at
FROM checked_positions SEMI JOIN live_positions_state USING (seq)
