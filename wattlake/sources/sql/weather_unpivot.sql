WITH variables AS (
    SELECT response_id, site_id, endpoint, times, payload -> '$.hourly_units' AS units,
           unnest(json_keys(payload, '$.hourly')) AS signal_type,
           unnest(json_extract(payload, '$.hourly.*')) AS readings
    FROM {validated_weather}
    WHERE reason IS NULL
), hours AS (
    SELECT response_id, signal_type, site_id, endpoint, units ->> ('$."' || signal_type || '"') AS unit,
           generate_subscripts(times, 1) AS place, unnest(times) AS minute,
           unnest(json_extract(readings, '$[*]')) AS reading
    FROM variables
    WHERE signal_type != 'time'
)
SELECT response_id, signal_type, (place - 1)::INT AS pos, site_id, endpoint,
       timezone('UTC', strptime(minute, '%Y-%m-%dT%H:%M')) AS ts,
       CASE WHEN json_type(reading) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(reading AS DOUBLE) END AS value,
       unit
FROM hours
