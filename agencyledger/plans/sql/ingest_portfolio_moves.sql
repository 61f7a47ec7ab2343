-- Distinct policy movements, earliest arrival kept, flagged late when created after the data day.
SELECT policy, line, data_date, move_type, bond, policy_year, effect_on, broker, batch_name, created_at,
       CAST(created_at AS DATE) > data_date AS late
FROM (SELECT *, row_number() OVER (
        PARTITION BY policy, line, data_date, move_type, modality, submodality, bond, policy_year, issued_on,
                     effect_on, expires_on, ends_on, country, premium_int, premium_ext, currency_int,
                     currency_ext, broker, subcode, share, holder_tax_id, holder_name, origin_policy,
                     transfer_date, transfer_status, status
        ORDER BY created_at, batch_name) AS rn
      FROM portfolio_moves)
WHERE rn = 1
