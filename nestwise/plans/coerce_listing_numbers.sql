SELECT row_id, {num:size_sqft}, {num:avg_meal_price}, {num:accident_count}, {num:crime_count},
  {num:police_station_count}, {num:congestion_index}, {num:distance_km}, {num:actual_rent}, {num:actual_safety_score},
  CAST({bad:size_sqft} + {bad:avg_meal_price} + {bad:accident_count} + {bad:crime_count} + {bad:police_station_count}
    + {bad:congestion_index} + {bad:distance_km} + {bad:actual_rent} + {bad:actual_safety_score} AS INTEGER) AS bad_cells
FROM listings
