keyed AS (
  SELECT NULLIF(NULLIF(lower(regexp_replace(regexp_replace(origin, '^{ws}+|{ws}+$', '', 'g'), '{ws}+', ' ', 'g')), ''), 'nan') AS origin,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(destination, '^{ws}+|{ws}+$', '', 'g'), '{ws}+', ' ', 'g')), ''), 'nan') AS destination,
    car_time, source, recorded_at
  FROM travel_times WHERE car_time IS NOT NULL
)
SELECT origin, destination, car_time, source, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY recorded_at, car_time, source) AS n
  FROM keyed WHERE origin IS NOT NULL AND destination IS NOT NULL
) WHERE n = 1
