-- Live positions with an email on 2024-12-31, linked to their principal office position.
WITH cur AS (
  SELECT * FROM brokers WHERE removed_on = DATE '2200-01-01'
    AND valid_from <= DATE '2024-12-31' AND DATE '2024-12-31' < valid_to
)
SELECT v.version_id, v.position, v.email, p.position AS principal_position,
       CASE WHEN p.surname IS NULL THEN NULL WHEN p.first_name IS NULL THEN p.surname
            ELSE p.first_name || ' ' || p.surname END AS principal_name,
       CASE WHEN v.position LIKE '%US%' THEN 'ADICIONAL' ELSE 'PRINCIPAL' END AS user_type,
       v.valid_from, v.valid_to, v.business_unit
FROM cur v JOIN cur p
  ON p.position = (CASE WHEN strpos(v.position, '-') > 0 THEN split_part(v.position, '-', 1) ELSE v.position END) || '-0000'
WHERE v.email IS NOT NULL
