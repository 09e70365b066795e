WITH history AS (
  SELECT n.ghcn_id, n.obs_date, n.element, n.amount AS new_record,
         if(n.element = 'tmin', min(o.amount), max(o.amount)) AS old_record,
         first(o.obs_date ORDER BY if(n.element = 'tmin', o.amount, -o.amount), o.obs_date DESC)
           AS old_record_date,
         count(*)::INT AS earlier_years
  FROM current_values n
  JOIN current_values o ON o.ghcn_id = n.ghcn_id AND o.element = n.element
    AND strftime(o.obs_date, '%m%d') = strftime(n.obs_date, '%m%d') AND o.obs_date < n.obs_date
  WHERE n.element <> 'snow'
  GROUP BY n.ghcn_id, n.obs_date, n.element, n.amount
)
SELECT * FROM history
WHERE earlier_years >= 3 AND if(element = 'tmin', new_record < old_record, new_record > old_record)
