per_city AS (
  SELECT city, count(DISTINCT area) AS areas, avg(actual_rent) AS mean_rent, avg(avg_meal_price) AS mean_meal_price,
    avg(distance_km) AS mean_distance_km, avg(safety_score) AS mean_safety
  FROM summary GROUP BY city
)
SELECT city, areas, mean_rent, mean_meal_price, mean_distance_km,
  round_even((100.0 - 100.0 * mean_rent / greatest(max(mean_rent) OVER (), 1.0)) * 10, 0) / 10 + 0.0 AS rent_score,
  round_even((100.0 - 100.0 * mean_meal_price / greatest(max(mean_meal_price) OVER (), 1.0)) * 10, 0) / 10 + 0.0 AS meal_score,
  round_even((100.0 - 100.0 * mean_distance_km / greatest(max(mean_distance_km) OVER (), 1.0)) * 10, 0) / 10 + 0.0 AS distance_score,
  round_even(mean_safety * 10, 0) / 10 + 0.0 AS safety_score
FROM per_city
