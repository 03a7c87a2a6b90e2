WITH lists AS (
    SELECT response_id, area_id, resolution, signal, unit,
           json_extract(try_cast(body AS JSON), '$.series[*]') AS pairs
    FROM (SELECT DISTINCT * FROM chunk_responses WHERE status = 200)
    JOIN signal_catalog USING (filter_id)
), elements AS (
    SELECT * EXCLUDE (pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM lists
)
SELECT response_id, (place - 1)::INT AS pos, area_id, resolution,
       timezone('UTC', epoch_ms(try_cast(pair ->> '$[0]' AS BIGINT))) AS ts,
       CASE WHEN regexp_full_match(pair ->> '$[1]', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(pair ->> '$[1]' AS DOUBLE))
            THEN try_cast(pair ->> '$[1]' AS DOUBLE) END AS value,
       signal, unit
FROM elements
WHERE json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(pair ->> '$[0]' AS DOUBLE) % 1 = 0
