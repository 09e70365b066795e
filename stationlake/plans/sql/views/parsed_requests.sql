-- Requests with normalised ids, the verdict on their dates and zone, and their date bounds.
WITH typed AS (
  SELECT request_id, requested_at, coalesce(tzone_out, 'UTC') AS zone_name,
         coalesce(list_sort(list_distinct([upper(id) FOR id IN station_ids])), []) AS station_ids,
         [CASE WHEN regexp_full_match(trim(d), '\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|\d{4})')
               THEN try_strptime(trim(d), ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d'])::DATE END
          FOR d IN date_range] AS dates
  FROM fetch_requests
)
SELECT *, list_min(dates) AS min_date, list_max(dates) + 1 AS max_date,
       timezone(known_zone, min_date::TIMESTAMP) AS start_time,
       timezone(known_zone, max_date::TIMESTAMP) AS end_time,
       CASE WHEN coalesce(len(dates), 0) = 0 THEN 'no_dates'
            WHEN list_count(dates) < len(dates) THEN 'bad_date'
            WHEN known_zone IS NULL THEN 'bad_zone'
            WHEN len(station_ids) = 0 THEN 'no_stations'
            ELSE 'ok' END AS status
FROM typed LEFT JOIN zone_names ON known_zone = zone_name
