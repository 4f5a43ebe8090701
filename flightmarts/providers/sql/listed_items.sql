-- uses: json_responses
-- The elements of each response's list. In `numbers`, decimal text has lost its quotes.
SELECT payload_id, (place - 1)::INT AS item_no, feed, subject, collected_at, item,
       regexp_replace(item, '"(-?)0*(\d+(?:\.\d+)?)"', '\1\2', 'g')::JSON AS numbers
FROM json_responses, unnest(
    CASE feed WHEN 'adsb' THEN doc -> '$.ac[*]'
              WHEN 'states' THEN doc -> '$.states[*]'
              WHEN 'schedules' THEN doc -> '$.response[*]'
              WHEN 'city_weather' THEN [doc]
              ELSE doc -> '$[*]' END) WITH ORDINALITY AS t(item, place)
