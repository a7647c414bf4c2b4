WITH
latest AS (
  SELECT m.* FROM meeting_qos m
  JOIN (SELECT meeting_id, max(instance) AS instance FROM meeting_qos GROUP BY meeting_id) l
    ON l.meeting_id = m.meeting_id AND l.instance = m.instance
), flat AS (SELECT meeting_id, rig, unnest(user_qos) AS q FROM latest),
samples AS (
  SELECT meeting_id, rig,
         epoch(CAST(strptime(q.date_time, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP))::BIGINT AS ts,
         CAST(nullif(regexp_extract(q.video_output.bitrate, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) / 1000 AS out_mbps,
         CAST(nullif(regexp_extract(q.video_input.bitrate, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) / 1000 AS in_mbps,
         CAST(nullif(regexp_extract(q.video_output.avg_loss, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS loss_pct,
         CAST(nullif(regexp_extract(q.video_output.latency, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS latency_ms,
         CAST(nullif(regexp_extract(q.video_output.frame_rate, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS fps,
         CAST(nullif(regexp_extract(q.video_output.resolution, '^\s*([0-9]+)\s*\*\s*([0-9]+)\s*$', 1), '') AS INTEGER) AS width,
         CAST(nullif(regexp_extract(q.video_output.resolution, '^\s*([0-9]+)\s*\*\s*([0-9]+)\s*$', 2), '') AS INTEGER) AS height
  FROM flat WHERE q.video_output IS NOT NULL AND trim(q.video_output.bitrate) <> ''
), sid AS (SELECT *, row_number() OVER () AS sid FROM samples),
matched AS (
  SELECT s.*, g.ts AS setting_ts, g.dl, g.ul, g.latency, g.loss,
         row_number() OVER (PARTITION BY s.sid ORDER BY g.ts DESC, g.dl DESC, g.ul DESC, g.latency DESC, g.loss DESC) AS rk
  FROM sid s JOIN shaping_log g ON g.rig = s.rig AND g.ts BETWEEN s.ts - 300 AND s.ts
), asof_rows AS (SELECT * FROM matched WHERE rk = 1)
SELECT meeting_id, rig, ts, setting_ts, dl, ul, latency, loss, out_mbps, in_mbps, fps FROM asof_rows
