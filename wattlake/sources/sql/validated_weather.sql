-- Each distinct weather response with its payload and the reason it is unusable, if any.
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS payload,
       json_extract_string(payload, '$.hourly.time[*]') AS times,
       CASE WHEN status IS NULL THEN 'no_connection'
            WHEN status != 200 THEN 'http_error'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(payload, ['$.hourly', '$.hourly_units', '$.hourly.time'])
                 IS DISTINCT FROM ['OBJECT', 'OBJECT', 'ARRAY'] THEN 'missing_section'
            WHEN list_bool_or([json_type(entry) != 'ARRAY' OR json_array_length(entry) != len(times)
                               FOR entry IN json_extract(payload, '$.hourly.*')]) THEN 'ragged'
            WHEN list_bool_or([entry IS NULL OR entry IS DISTINCT FROM
                                   strftime(try_strptime(entry, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M')
                               FOR entry IN times]) THEN 'bad_time' END AS reason
FROM (SELECT DISTINCT * FROM weather_responses)
