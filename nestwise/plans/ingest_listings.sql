SELECT row_id, listed_at, city, area, work_location, house_type, furnishing, traffic_level, size_sqft, avg_meal_price,
  accident_count, crime_count, police_station_count, congestion_index, distance_km, actual_rent, actual_safety_score
FROM clean_listings
