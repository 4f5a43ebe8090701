-- uses: json_responses
WITH cubes AS (
    SELECT *, doc ->> '$.id[*]' AS names, try_cast(doc ->> '$.size[*]' AS BIGINT[]) AS sizes
    FROM json_responses
    WHERE feed = 'cube'
), codes AS (
    SELECT payload_id, name, sizes[axis] AS size,
           coalesce(list_product(sizes[axis + 1:]), 1)::BIGINT AS stride,
           if(entry.type = 'VARCHAR', entry.value ->> '$', entry.key) AS code,
           if(entry.type = 'VARCHAR', entry.key, entry.value ->> '$')::BIGINT AS place
    FROM cubes, unnest(names) WITH ORDINALITY AS t(name, axis),
         json_each(doc -> 'dimension' -> name -> 'category' -> 'index') AS entry
), cells AS (
    SELECT payload_id, collected_at, try_cast(entry.key AS BIGINT) AS cell,
           entry.value ->> '$' AS amount
    FROM cubes, json_each(doc -> 'value') AS entry
    WHERE cell >= 0 AND cell < list_product(sizes)
)
SELECT m.code AS report_month, upper(string_split(a.code, '_')[-1]) AS airport_icao,
       trunc(try_cast(amount AS DOUBLE))::BIGINT AS passengers, collected_at AS fetched_at
FROM cells c
JOIN codes m ON m.payload_id = c.payload_id AND m.name = 'time'
            AND m.place = cell // m.stride % m.size
JOIN codes a ON a.payload_id = c.payload_id AND a.name = 'rep_airp'
            AND a.place = cell // a.stride % a.size
WHERE regexp_full_match(airport_icao, '[A-Z0-9]{4}') AND regexp_full_match(amount, '-?\d+(\.\d+)?')
QUALIFY row_number() OVER (
    PARTITION BY report_month, airport_icao
    ORDER BY collected_at DESC, c.payload_id DESC, cell DESC) = 1
