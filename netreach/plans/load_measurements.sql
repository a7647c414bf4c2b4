SELECT unit_id, dtime, target, address, fetch_time, bytes_total, bytes_sec, warmup_time, sequence, threads,
       successes, failures, location_id, CAST(date_trunc('month', dtime) AS DATE) AS month
FROM httpget WHERE dtime IS NOT NULL
