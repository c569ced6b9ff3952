SELECT search_id,
  CASE WHEN contains(t, 'compare') OR contains(t, 'vs') THEN 'comparison'
       WHEN contains(t, 'food') OR contains(t, 'restaurant') OR contains(t, 'biryani') THEN 'food_search'
       ELSE 'ranked_search' END AS intent
FROM (SELECT DISTINCT search_id, {text:search_query} AS t FROM searches)
