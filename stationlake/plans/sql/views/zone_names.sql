-- The names of the time zones, without the three-letter aliases that are no IANA names.
SELECT name AS known_zone FROM pg_timezone_names()
WHERE length(name) <> 3
   OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET')
