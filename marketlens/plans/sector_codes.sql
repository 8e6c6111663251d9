SELECT sector AS sector_name,
       coalesce(m.code, upper(substr(sector, 1, 4))) AS sector_code, m.code IS NOT NULL AS mapped
FROM (SELECT DISTINCT sector FROM symbol_profiles WHERE sector IS NOT NULL) p
LEFT JOIN (VALUES ('Technology', 'TECH'), ('Financial Services', 'FIN'),
  ('Communication Services', 'COMM'), ('Consumer Cyclical', 'CONS'), ('Healthcare', 'HLTH'),
  ('Industrials', 'INDS'), ('Energy', 'ENRG'), ('Utilities', 'UTIL'), ('Real Estate', 'REIT'),
  ('Basic Materials', 'MATL'), ('Consumer Defensive', 'CDEF')) m(name, code) ON p.sector = m.name
