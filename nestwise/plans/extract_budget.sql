SELECT DISTINCT search_id,
  CAST(NULLIF(regexp_extract(translate(search_query, '०१२३४५६७८९௦௧௨௩௪௫௬௭௮௯೦೧೨೩೪೫೬೭೮೯',
    '012345678901234567890123456789'), '([0-9]{4,6})', 1), '') AS INTEGER) AS budget
FROM searches
