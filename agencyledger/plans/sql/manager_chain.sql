-- Three levels of managers on 2024-06-30; a missing level empties the higher ones.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM brokers WHERE removed_on = DATE '2200-01-01' AND valid_from <= DATE '2024-06-30'
      AND DATE '2024-06-30' < valid_to) WHERE rn = 1
), m AS (
  SELECT * FROM v WHERE role_from <= DATE '2024-06-30' AND role_to > DATE '2024-06-30'
)
SELECT v.position_id, m1.position_id AS manager1_id, m1.title AS manager1_title,
       m2.position_id AS manager2_id, m2.title AS manager2_title,
       m3.position_id AS manager3_id, m3.title AS manager3_title
FROM v
LEFT JOIN m m1 ON m1.position_id = v.manager_id
LEFT JOIN m m2 ON m2.position_id = m1.manager_id
LEFT JOIN m m3 ON m3.position_id = m2.manager_id
