-- Children, through the manager pointers, of every position named in the assignments, on 2024-06-30.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY valid_from DESC, version_id DESC) AS rn
    FROM brokers WHERE removed_on = DATE '2200-01-01' AND valid_from <= DATE '2024-06-30'
      AND DATE '2024-06-30' < valid_to) WHERE rn = 1
), r AS (
  SELECT DISTINCT position AS parent_position FROM assignments
), p AS (
  SELECT r.parent_position, v.position_id AS parent_id FROM r LEFT JOIN v ON v.position = r.parent_position
)
SELECT p.parent_position, p.parent_id, c.position_id AS child_id, c.position AS child_position,
       c.title AS child_title
FROM p LEFT JOIN v c ON c.manager_id = p.parent_id
