WITH RECURSIVE edges AS (
  SELECT pickup_location_id AS u, dropoff_location_id AS v, count(*) AS w
  FROM @zone_trips@ t
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  GROUP BY ALL
), nodes AS (
  SELECT u AS id FROM edges UNION SELECT v FROM edges
), links AS (
  SELECT least(u, v) AS a, greatest(u, v) AS b FROM edges WHERE u <> v GROUP BY 1, 2 HAVING sum(w) >= 5
), both_ways AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.src, l.b FROM reach r JOIN both_ways l ON l.a = r.dst
)
SELECT CAST(src AS INTEGER) AS location_id, CAST(min(dst) AS INTEGER) AS component_id
FROM reach
GROUP BY src
