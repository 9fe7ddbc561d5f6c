WITH RECURSIVE edges AS (
  SELECT pickup_location_id AS u, dropoff_location_id AS v, count(*) AS w
  FROM @zone_trips@ t
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  GROUP BY ALL
), nodes AS (
  SELECT u AS id FROM edges UNION SELECT v FROM edges
), outw AS (
  SELECT u, sum(w) AS ow FROM edges GROUP BY u
), trans AS (
  SELECT e.u, e.v, e.w / o.ow AS p FROM edges e JOIN outw o ON o.u = e.u
), info AS (
  SELECT n.id, o.u IS NULL AS dangling, (SELECT count(*) FROM nodes) AS n
  FROM nodes n LEFT JOIN outw o ON o.u = n.id
), pr(it, id, rank) AS (
  SELECT 0, id, 1.0 / n FROM info
  UNION ALL
  SELECT it, id, rank FROM (
    SELECT s.it + 1 AS it, i.id,
           0.15 / i.n + 0.85 * (coalesce(c.c, 0) + s.dm / i.n) AS rank
    FROM info i
    JOIN (SELECT max(it) AS it, sum(CASE WHEN x.dangling THEN r.rank ELSE 0 END) AS dm
          FROM pr r JOIN info x ON x.id = r.id) s ON true
    LEFT JOIN (SELECT t.v AS id, sum(r.rank * t.p) AS c FROM pr r JOIN trans t ON t.u = r.id GROUP BY t.v) c
      ON c.id = i.id
    WHERE s.it < 200
  ) step
)
SELECT CAST(id AS INTEGER) AS location_id, rank FROM pr WHERE it = 200
