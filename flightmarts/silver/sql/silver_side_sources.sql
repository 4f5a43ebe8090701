-- uses: checked_side_messages
SELECT * EXCLUDE (valid)
FROM checked_side_messages
WHERE valid
  AND (dataset <> 'aircraft' OR coalesce(try_cast(payload ->> 'capacity' AS DOUBLE) > 0, true))
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY collected_at DESC, seq DESC) = 1
