-- Per weather site: calls, usable responses, failures by kind and last usable fetch.
WITH r AS (
  SELECT site_id, status, fetched_at,
         coalesce(status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(json_extract(body, '$.daily')) = 'OBJECT', false) AS usable
  FROM weather_responses
)
SELECT s.site_id,
       count(r.site_id) AS calls,
       count(*) FILTER (WHERE r.usable) AS ok,
       count(*) FILTER (WHERE r.status BETWEEN 400 AND 499 AND r.status <> 429) AS client_errors,
       count(*) FILTER (WHERE r.status = 429) AS rate_limited,
       count(*) FILTER (WHERE r.status BETWEEN 500 AND 599) AS server_errors,
       max(r.fetched_at) FILTER (WHERE r.usable) AS last_success
FROM weather_sites s LEFT JOIN r USING (site_id)
GROUP BY s.site_id
