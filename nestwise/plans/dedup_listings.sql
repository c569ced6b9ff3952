SELECT min(row_id) AS row_id, count(*) AS copies FROM listings
GROUP BY listed_at, city, area, work_location, house_type, furnishing, traffic_level, size_sqft, avg_meal_price,
  accident_count, crime_count, police_station_count, congestion_index, distance_km, actual_rent, actual_safety_score,
  description, predicted_rent, monthly_food_cost, commute_cost, safety_score, predicted_tcol, suitability_class,
  area_cluster, outlier_flag
