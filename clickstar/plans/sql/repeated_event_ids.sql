SELECT id, count(*) AS "rows", count(DISTINCT ("partition", "offset")) AS records
FROM decoded WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
