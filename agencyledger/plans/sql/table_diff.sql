-- Distinct portfolio lines missing from the lines derived from the movement feed.
SELECT policy, bond, policy_year, broker, subcode FROM portfolio
EXCEPT
(SELECT policy, CAST(0 AS BIGINT), policy_year,
        CASE WHEN length(broker) >= 4 THEN substr(broker, 1, 4) ELSE lpad(broker, 4, '0') END,
        CASE WHEN length(subcode) >= 4 THEN substr(subcode, 1, 4) ELSE lpad(subcode, 4, '0') END
 FROM portfolio_moves WHERE line = 'CREDITO' AND move_type IN (1, 2)
 UNION
 SELECT policy, bond, 0,
        CASE WHEN strpos(broker, '-') > 0 THEN substr(broker, 1, strpos(broker, '-') - 1) ELSE broker END,
        CASE WHEN strpos(broker, '-') > 0 THEN substr(broker, strpos(broker, '-') + 1) ELSE '' END
 FROM portfolio_moves WHERE line = 'CAUCION')
