SELECT city, area, position, outlet_id, rating, avg_meal_price FROM (
  SELECT city, area, outlet_id, rating, avg_meal_price,
    CAST(row_number() OVER (PARTITION BY city, area ORDER BY rating DESC NULLS LAST, avg_meal_price, outlet_id) AS INTEGER) AS position
  FROM clean_outlets
) WHERE position <= 10
