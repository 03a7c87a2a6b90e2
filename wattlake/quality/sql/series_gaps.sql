WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, signal ORDER BY ts) AS n
    FROM {current_market}
    WHERE category IS NOT NULL
)
SELECT area_id, signal, lag(ts) OVER series + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       (epoch_ms(ts) - epoch_ms(lag(ts) OVER series)) // 3600000 - 1 AS missing_hours,
       n - lag(n) OVER series - 1 AS null_hours
FROM numbered
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY area_id, signal ORDER BY ts)
QUALIFY missing_hours > 0
