-- One weather request per site with a non-empty window, start clamped to 93 days before 2026-03-01.
WITH w AS (
  SELECT site_id, latitude, longitude, timezone,
         greatest(start_date, DATE '2026-03-01' - INTERVAL 93 DAYS)::DATE AS start_date, end_date
  FROM weather_sites
)
SELECT site_id, start_date, end_date,
       'https://weather.invalid/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&daily=temperature_2m_mean,precipitation_sum&timezone=' || replace(timezone, '/', '%2F')
       || '&past_days=0&start_date=' || strftime(start_date, '%Y-%m-%d')
       || '&end_date=' || strftime(end_date, '%Y-%m-%d') AS url
FROM w WHERE start_date <= end_date
