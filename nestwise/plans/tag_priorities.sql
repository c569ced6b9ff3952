SELECT search_id,
  CASE WHEN contains(t, 'cheap') OR contains(t, 'affordable') OR contains(t, 'budget') THEN 'High' END AS budget_priority,
  CASE WHEN contains(t, 'safe') OR contains(t, 'security') THEN 'High' END AS safety_priority,
  CASE WHEN contains(t, 'near') OR contains(t, 'office') OR contains(t, 'work') THEN 'High' END AS commute_priority,
  CASE WHEN contains(t, 'food') THEN 'High' END AS food_priority
FROM (SELECT DISTINCT search_id, {text:search_query} AS t FROM searches)
