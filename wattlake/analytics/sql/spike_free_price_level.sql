WITH RECURSIVE passes(area_id, month_start, removals, hours, kept) AS (
    SELECT area_id, date_trunc('month', day)::DATE, 0, count(*), list(price) FROM {known_prices} GROUP BY ALL
    UNION ALL
    SELECT area_id, month_start, removals + 1, hours, [price FOR price IN kept IF price <= ceiling]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS ceiling FROM passes WHERE len(kept) >= 24)
    WHERE list_max(kept) > greatest(ceiling, list_min(kept))
)
SELECT area_id, month_start, removals AS rounds, hours - len(kept) AS spike_hours, len(kept) AS kept_hours,
       list_avg(kept) AS level, list_max(kept) AS max_kept
FROM passes
QUALIFY removals = max(removals) OVER (PARTITION BY area_id, month_start)
