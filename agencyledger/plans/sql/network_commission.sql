-- Commission per period, position and currency, and that of the positions it manages.
WITH RECURSIVE c AS (
  SELECT c.period_id, c.position_id, c.currency, c.commission, p.starts_on AS day
  FROM credits c JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
), v AS (
  SELECT * FROM (
    SELECT d.day, b.position_id, b.manager_id, b.role_from, b.role_to,
           row_number() OVER (PARTITION BY d.day, b.position_id ORDER BY b.valid_from DESC, b.version_id DESC) AS rn
    FROM (SELECT DISTINCT day FROM c) d
    JOIN brokers b ON b.removed_on = DATE '2200-01-01' AND b.valid_from <= d.day AND d.day < b.valid_to)
  WHERE rn = 1
), up AS (
  SELECT v.day, v.position_id, m.position_id AS manager, m.manager_id AS next, 1 AS level
  FROM v JOIN v m ON m.day = v.day AND m.position_id = v.manager_id
   AND m.role_from <= m.day AND (m.role_to IS NULL OR m.role_to > m.day)
  UNION ALL
  SELECT up.day, up.position_id, m.position_id, m.manager_id, up.level + 1
  FROM up JOIN v m ON m.day = up.day AND m.position_id = up.next
   AND m.role_from <= m.day AND (m.role_to IS NULL OR m.role_to > m.day)
  WHERE up.level < 3
), pairs AS (
  SELECT DISTINCT day, position_id, manager FROM up
), amounts AS (
  SELECT period_id, position_id, currency, commission AS own, CAST(NULL AS DECIMAL(25,10)) AS network,
         CAST(NULL AS BIGINT) AS member FROM c
  UNION ALL
  SELECT c.period_id, pairs.manager, c.currency, NULL, c.commission, c.position_id
  FROM c JOIN pairs ON pairs.day = c.day AND pairs.position_id = c.position_id
)
SELECT period_id, position_id, currency, CAST(coalesce(sum(own), 0) AS DECIMAL(38,10)) AS own,
       CAST(coalesce(sum(network), 0) AS DECIMAL(38,10)) AS network, count(DISTINCT member) AS members
FROM amounts GROUP BY period_id, position_id, currency
