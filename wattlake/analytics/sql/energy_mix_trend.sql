SELECT *, energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY area_id, month_start), 0) AS share,
       (rank() OVER (PARTITION BY area_id, month_start ORDER BY energy_mwh DESC))::INT AS source_rank
FROM (SELECT area_id, date_trunc('month', day)::DATE AS month_start, signal AS source, sum(value) AS energy_mwh
      FROM {generation_values}
      GROUP BY ALL)
