SELECT DISTINCT search_id, {text:search_query} AS text FROM searches
