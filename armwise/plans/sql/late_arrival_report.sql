WITH d AS (SELECT DISTINCT answer_id, form, submitted_at, ingested_at FROM answers)
SELECT form, CAST(ingested_at AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(submitted_at) > 86400000000) AS n_late,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(submitted_at)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY ALL
