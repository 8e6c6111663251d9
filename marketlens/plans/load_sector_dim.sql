WITH n AS (SELECT lower(trim(sector)) AS lname, min(trim(sector) COLLATE "binary") AS sector_name
           FROM symbol_profiles WHERE sector IS NOT NULL AND trim(sector) <> '' GROUP BY lower(trim(sector))),
a AS (SELECT n.sector_name, coalesce(m.code, upper(substr(n.sector_name, 1, 4))) AS sector_code
      FROM n LEFT JOIN (VALUES ('Technology', 'TECH'), ('Financial Services', 'FIN'),
  ('Communication Services', 'COMM'), ('Consumer Cyclical', 'CONS'), ('Healthcare', 'HLTH'),
  ('Industrials', 'INDS'), ('Energy', 'ENRG'), ('Utilities', 'UTIL'), ('Real Estate', 'REIT'),
  ('Basic Materials', 'MATL'), ('Consumer Defensive', 'CDEF')) m(name, code) ON n.sector_name = m.name
      WHERE n.lname NOT IN (SELECT lower(sector_name) FROM sector_dim)),
k AS (SELECT (SELECT max(sector_id) FROM sector_dim) + row_number() OVER (ORDER BY sector_name) AS sector_id,
             sector_name, sector_code FROM a),
codes AS (SELECT sector_code, count(*) AS holders FROM
          (SELECT sector_code FROM sector_dim UNION ALL SELECT sector_code FROM a) GROUP BY sector_code),
new_sectors AS (SELECT k.sector_id, k.sector_name, k.sector_code, codes.holders > 1 AS code_collides
                FROM k JOIN codes ON k.sector_code = codes.sector_code)
SELECT * FROM new_sectors
