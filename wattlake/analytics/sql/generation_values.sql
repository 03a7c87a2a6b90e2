-- The current generation values that are not null.
FROM {current_market}
WHERE category = 'generation' AND value IS NOT NULL
