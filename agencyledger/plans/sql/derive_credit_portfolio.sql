-- Portfolio rows from distinct credit-line new-business and renewal movements.
SELECT policy, policy_year, effect_on, expires_on,
       CAST(CASE WHEN country BETWEEN 1 AND 52 THEN 116 ELSE country END AS INTEGER) AS country,
       CASE WHEN length(broker) >= 4 THEN substr(broker, 1, 4) ELSE lpad(broker, 4, '0') END AS broker,
       CASE WHEN length(subcode) >= 4 THEN substr(subcode, 1, 4) ELSE lpad(subcode, 4, '0') END AS subcode,
       CAST(share * 100 AS DECIMAL(25,10)) AS share, CAST(0 AS BIGINT) AS bond, 1 AS active,
       1 AS is_principal, effect_on AS starts_on, DATE '2200-01-01' AS ends_on
FROM (SELECT DISTINCT * EXCLUDE (batch_name, created_at) FROM portfolio_moves
      WHERE line = 'CREDITO' AND move_type IN (1, 2))
