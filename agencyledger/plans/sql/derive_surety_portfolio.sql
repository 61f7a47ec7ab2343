-- Portfolio rows from distinct surety movements.
SELECT policy, bond, modality, submodality, effect_on, expires_on, country,
       CASE WHEN strpos(broker, '-') > 0 THEN substr(broker, 1, strpos(broker, '-') - 1) ELSE broker END AS broker,
       CASE WHEN strpos(broker, '-') > 0 THEN substr(broker, strpos(broker, '-') + 1) ELSE '' END AS subcode,
       CAST(100 AS DECIMAL(25,10)) AS share, 0 AS policy_year, 1 AS active, 1 AS is_principal,
       effect_on AS starts_on, expires_on AS ends_on
FROM (SELECT DISTINCT * EXCLUDE (batch_name, created_at) FROM portfolio_moves WHERE line = 'CAUCION')
