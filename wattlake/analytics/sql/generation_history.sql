SELECT request_id, signal AS source, ts, value AS generation_mw
FROM history_requests r
JOIN {current_market} USING (area_id)
WHERE route = 'generation' AND category = 'generation'
  AND day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)
  AND coalesce(translate(r.source, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), signal) = signal
