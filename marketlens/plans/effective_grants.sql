WITH p AS (SELECT DISTINCT lower(login_name) AS login, sector_id FROM access_grants
           WHERE is_active AND revoked_at IS NULL)
SELECT p.login, p.sector_id, d.sector_code,
       (SELECT count(*) FROM listed_symbols s WHERE s.sector_id = p.sector_id) AS symbol_count
FROM p LEFT JOIN sector_dim d ON p.sector_id = d.sector_id
