-- uses: identified_positions
SELECT seq, operator_name, operator_country, operator_category, type_name, airframe,
       wake_category, emitter_class
FROM identified_positions
