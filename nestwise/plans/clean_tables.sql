-- Shared definitions: typed, validated, de-duplicated and fenced listings,
-- clean outlets, the feature table and the area summary, from the raw tables.
typed_listings AS (
  SELECT row_id, listed_at,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(city, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+', ' ', 'g')), ''), 'nan') AS city,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(area, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+', ' ', 'g')), ''), 'nan') AS area,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(work_location, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+', ' ', 'g')), ''), 'nan') AS work_location,
    CASE lower(regexp_replace(house_type, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'))
      WHEN '1bhk' THEN '1BHK' WHEN '2bhk' THEN '2BHK' WHEN 'pg' THEN 'PG' END AS house_type,
    CASE lower(regexp_replace(furnishing, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'))
      WHEN 'furnished' THEN 'Furnished' WHEN 'semi-furnished' THEN 'Semi-Furnished' WHEN 'unfurnished' THEN 'Unfurnished' END AS furnishing,
    CASE lower(regexp_replace(traffic_level, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'))
      WHEN 'high' THEN 'High' WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' END AS traffic_level,
    {num:size_sqft}, {num:avg_meal_price}, {num:accident_count}, {num:crime_count}, {num:police_station_count},
    {num:congestion_index}, {num:distance_km}, {num:actual_rent}, {num:actual_safety_score}
  FROM listings
),
valid_listings AS (
  SELECT * FROM typed_listings
  WHERE city IS NOT NULL AND area IS NOT NULL AND work_location IS NOT NULL AND house_type IS NOT NULL
    AND size_sqft IS NOT NULL AND actual_rent IS NOT NULL AND distance_km IS NOT NULL
),
dedup_valid AS (
  SELECT min(row_id) AS row_id, arg_min(listed_at, row_id) AS listed_at, city, area, work_location, house_type,
    furnishing, traffic_level, size_sqft, avg_meal_price, accident_count, crime_count, police_station_count,
    congestion_index, distance_km, actual_rent, actual_safety_score
  FROM valid_listings
  GROUP BY ALL
),
fence_size AS (SELECT quantile_cont(size_sqft, 0.25) AS q1, quantile_cont(size_sqft, 0.75) AS q3 FROM dedup_valid),
stage_size AS (
  SELECT d.* FROM dedup_valid d, fence_size f
  WHERE d.size_sqft BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
fence_rent AS (SELECT quantile_cont(actual_rent, 0.25) AS q1, quantile_cont(actual_rent, 0.75) AS q3 FROM stage_size),
stage_rent AS (
  SELECT d.* FROM stage_size d, fence_rent f
  WHERE d.actual_rent BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
fence_distance AS (SELECT quantile_cont(distance_km, 0.25) AS q1, quantile_cont(distance_km, 0.75) AS q3 FROM stage_rent),
clean_listings AS (
  SELECT d.* FROM stage_rent d, fence_distance f
  WHERE d.distance_km BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
typed_outlets AS (
  SELECT outlet_id,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(city, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+', ' ', 'g')), ''), 'nan') AS city,
    NULLIF(NULLIF(lower(regexp_replace(regexp_replace(area, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'), '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+', ' ', 'g')), ''), 'nan') AS area,
    {tidy:restaurant_name},
    CASE lower(regexp_replace(food_type, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}\x{001C}-\x{001F}]+$', '', 'g'))
      WHEN 'cloud kitchen' THEN 'Cloud Kitchen' WHEN 'restaurant' THEN 'Restaurant' END AS food_type,
    {tidy:cuisine},
    {num:avg_meal_price},
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
  FROM outlets
),
clean_outlets AS (
  SELECT min(outlet_id) AS outlet_id, city, area, restaurant_name, food_type, cuisine, avg_meal_price, rating
  FROM typed_outlets
  WHERE city IS NOT NULL AND area IS NOT NULL AND avg_meal_price > 20 AND avg_meal_price < 2000
  GROUP BY ALL
),
category_modes AS (
  SELECT
    (SELECT furnishing FROM clean_listings WHERE furnishing IS NOT NULL GROUP BY furnishing ORDER BY count(*) DESC, furnishing LIMIT 1) AS m_furnishing,
    (SELECT traffic_level FROM clean_listings WHERE traffic_level IS NOT NULL GROUP BY traffic_level ORDER BY count(*) DESC, traffic_level LIMIT 1) AS m_traffic
),
numeric_medians AS (
  SELECT median(size_sqft) AS size_sqft, median(avg_meal_price) AS avg_meal_price, median(accident_count) AS accident_count,
    median(crime_count) AS crime_count, median(police_station_count) AS police_station_count,
    median(congestion_index) AS congestion_index, median(distance_km) AS distance_km, median(actual_rent) AS actual_rent,
    median(actual_safety_score) AS actual_safety_score
  FROM clean_listings
),
filled_listings AS (
  SELECT l.row_id, l.city, l.area, l.work_location, l.house_type,
    coalesce(l.furnishing, c.m_furnishing) AS furnishing, coalesce(l.traffic_level, c.m_traffic) AS traffic_level,
    coalesce(l.size_sqft, m.size_sqft) AS size_sqft, coalesce(l.avg_meal_price, m.avg_meal_price) AS avg_meal_price,
    coalesce(l.accident_count, m.accident_count) AS accident_count, coalesce(l.crime_count, m.crime_count) AS crime_count,
    coalesce(l.police_station_count, m.police_station_count) AS police_station_count,
    coalesce(l.congestion_index, m.congestion_index) AS congestion_index, coalesce(l.distance_km, m.distance_km) AS distance_km,
    coalesce(l.actual_rent, m.actual_rent) AS actual_rent, coalesce(l.actual_safety_score, m.actual_safety_score) AS safety_score
  FROM clean_listings l, category_modes c, numeric_medians m
),
coded_listings AS (
  SELECT *,
    CAST((SELECT count(DISTINCT x.house_type) FROM clean_listings x WHERE x.house_type < f.house_type) AS INTEGER) AS house_code,
    CAST((SELECT count(DISTINCT x.furnishing) FROM clean_listings x WHERE x.furnishing < f.furnishing) AS INTEGER) AS furnishing_code,
    CAST((SELECT count(DISTINCT x.traffic_level) FROM clean_listings x WHERE x.traffic_level < f.traffic_level) AS INTEGER) AS traffic_code
  FROM filled_listings f
),
area_prices AS (SELECT city, area, avg(avg_meal_price) AS area_price FROM clean_outlets GROUP BY city, area),
priced_listings AS (
  SELECT c.*, p.area_price AS matched_price FROM coded_listings c LEFT JOIN area_prices p ON c.city = p.city AND c.area = p.area
),
features AS (
  SELECT row_id, city, area, work_location, house_code, furnishing_code, traffic_code, size_sqft, avg_meal_price,
    accident_count, crime_count, police_station_count, congestion_index, distance_km, actual_rent, safety_score,
    risk_index, traffic_score,
    round_even((safety_score - traffic_score - risk_index) * 100, 0) / 100 + 0.0 AS overall_score,
    round_even(police_station_count / (distance_km + 1.0) * 10000, 0) / 10000 + 0.0 AS accessibility_score,
    round_even(coalesce(matched_price, (SELECT avg(matched_price) FROM priced_listings)) * 60 * 100, 0) / 100 + 0.0 AS monthly_food_cost,
    round_even(distance_km * 4 * 26 * 2 * 100, 0) / 100 + 0.0 AS commute_cost,
    coalesce(matched_price, (SELECT avg(matched_price) FROM priced_listings)) AS area_price
  FROM (
    SELECT *,
      round_even((0.6 * crime_count + 0.4 * accident_count) * 100, 0) / 100 + 0.0 AS risk_index,
      round_even((traffic_code * congestion_index) * 100, 0) / 100 + 0.0 AS traffic_score
    FROM priced_listings
  )
),
summary AS (
  SELECT city, area, work_location, count(*) AS listing_count,
    median(size_sqft) AS size_sqft, median(CAST(furnishing_code AS DOUBLE)) AS furnishing_code,
    median(CAST(traffic_code AS DOUBLE)) AS traffic_code,
    CAST(sum(CAST(avg_meal_price AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(avg_meal_price) AS DOUBLE), 0) AS avg_meal_price, CAST(sum(CAST(accident_count AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(accident_count) AS DOUBLE), 0) AS accident_count, CAST(sum(CAST(crime_count AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(crime_count) AS DOUBLE), 0) AS crime_count,
    CAST(sum(CAST(police_station_count AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(police_station_count) AS DOUBLE), 0) AS police_station_count, CAST(sum(CAST(congestion_index AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(congestion_index) AS DOUBLE), 0) AS congestion_index,
    CAST(sum(CAST(distance_km AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(distance_km) AS DOUBLE), 0) AS distance_km, CAST(sum(CAST(safety_score AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(safety_score) AS DOUBLE), 0) AS safety_score, CAST(sum(CAST(risk_index AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(risk_index) AS DOUBLE), 0) AS risk_index,
    CAST(sum(CAST(traffic_score AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(traffic_score) AS DOUBLE), 0) AS traffic_score, CAST(sum(CAST(overall_score AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(overall_score) AS DOUBLE), 0) AS overall_score,
    CAST(sum(CAST(accessibility_score AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(accessibility_score) AS DOUBLE), 0) AS accessibility_score, CAST(sum(CAST(actual_rent AS DECIMAL(24,6))) AS DOUBLE) / NULLIF(CAST(count(actual_rent) AS DOUBLE), 0) AS actual_rent
  FROM features GROUP BY city, area, work_location
)
