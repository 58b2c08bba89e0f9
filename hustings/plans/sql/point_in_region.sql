-- Region strictly containing each distinct cached point (odd number of rings, on no edge), lowest ordinal;
-- points outside the national box get null.
WITH pts AS (SELECT DISTINCT lat, lng FROM location_cache WHERE lat IS NOT NULL AND lng IS NOT NULL),
rings AS (SELECT region, ordinal, r.i AS ring, rings[r.i] AS pts
          FROM regions, (SELECT unnest(range(1, 1000)) AS i) r WHERE r.i <= len(rings)),
edges AS (SELECT region, ordinal, ring, pts[j].lng AS x1, pts[j].lat AS y1, pts[j + 1].lng AS x2, pts[j + 1].lat AS y2
          FROM rings, (SELECT unnest(range(1, 100000)) AS j) e WHERE e.j < len(pts)),
boxed AS (SELECT * FROM pts WHERE lng BETWEEN 96.8168 AND 159.1092 AND lat BETWEEN -43.7405 AND -9.1422),
tests AS (
  SELECT b.lat, b.lng, e.region, e.ordinal, e.ring,
         sum(CASE WHEN (e.y1 > b.lat) <> (e.y2 > b.lat)
                   AND b.lng < (e.x2 - e.x1) * (b.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
         max(CASE WHEN (e.x2 - e.x1) * (b.lat - e.y1) - (e.y2 - e.y1) * (b.lng - e.x1) = 0
                   AND b.lng BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND b.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) THEN 1 ELSE 0 END) AS touches
  FROM boxed b, edges e GROUP BY ALL),
inside AS (SELECT lat, lng, region, ordinal FROM tests GROUP BY ALL
           HAVING sum(crossings % 2) % 2 = 1 AND max(touches) = 0)
SELECT p.lat, p.lng, (SELECT arg_min(i.region, i.ordinal) FROM inside i WHERE i.lat = p.lat AND i.lng = p.lng) AS region
FROM pts p
