WITH s AS (
  SELECT street_id, geom,
         CASE WHEN regexp_full_match(highway, '(motorway|trunk|primary|secondary)(_link)?') THEN 1.0
              WHEN highway IN ('tertiary', 'tertiary_link') THEN 2.0
              WHEN highway = 'residential' THEN 3.0
              WHEN highway IN ('footway', 'path', 'steps', 'cycleway', 'pedestrian') THEN 4.0
              WHEN highway = 'service' THEN 4.5 ELSE 5.0 END::DOUBLE AS highway_level
  FROM streets
), seg AS (
  SELECT street_id, highway_level, geom[i].x AS x1, geom[i].y AS y1, geom[i + 1].x AS x2, geom[i + 1].y AS y2
  FROM s, unnest(range(1, len(geom))) t(i)
), kept AS (
  SELECT street_id, any_value(highway_level) AS highway_level,
         sum(sqrt(((x2 - x1) * 111195 * cos(radians(y1))) ** 2 + ((y2 - y1) * 111195) ** 2)) / 1000 AS km
  FROM seg GROUP BY street_id
  HAVING sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) * (x1 + x2) / 2) / sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) < -80
), p AS (
  SELECT bssid, avg(lon) AS lon, avg(lat) AS lat FROM (
    SELECT DISTINCT lower(mac) AS bssid, lat, lon FROM ap_sightings
    WHERE type = 'WIFI' AND first_seen > TIMESTAMP '1970-01-01' AND NOT (lat = 0 AND lon = 0)
      AND lower(trim(mac)) <> '00:00:00:00:00:00')
  GROUP BY bssid
), d AS (  -- Every access point is measured against every segment of every street.
  SELECT p.bssid, seg.highway_level, (x1 - lon) * 111195 * cos(radians(lat)) AS ax, (y1 - lat) * 111195 AS ay,
         (x2 - x1) * 111195 * cos(radians(lat)) AS dx, (y2 - y1) * 111195 AS dy
  FROM p, seg WHERE street_id IN (SELECT street_id FROM kept)
), t AS (
  SELECT *, greatest(0, least(1, coalesce(-(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS u FROM d
), a AS (
  SELECT bssid, min(highway_level) AS highway_level FROM t
  WHERE sqrt((ax + u * dx) ** 2 + (ay + u * dy) ** 2) <= 50 GROUP BY bssid
), n AS (SELECT highway_level, count(*) AS aps FROM a GROUP BY highway_level)
SELECT highway_level, count(*) AS streets, sum(km) AS km, coalesce(any_value(aps), 0) AS aps,
       coalesce(any_value(aps), 0) / sum(km) AS aps_per_km, 5 - highway_level AS weight,
       (5 - highway_level) * coalesce(any_value(aps), 0) / sum(km) AS weighted
FROM kept LEFT JOIN n USING (highway_level) GROUP BY highway_level
