SELECT city, area, CAST(floor(max(avg_meal_price)) AS INTEGER) AS max_price,
  least(300, CAST(floor(max(avg_meal_price)) AS INTEGER)) AS default_cap
FROM clean_outlets GROUP BY city, area
