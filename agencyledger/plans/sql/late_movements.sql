-- Distinct movements per data date and line, late arrivals and the longest delay.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY policy, line, data_date, move_type, modality, submodality, bond, policy_year, issued_on,
                   effect_on, expires_on, ends_on, country, premium_int, premium_ext, currency_int,
                   currency_ext, broker, subcode, share, holder_tax_id, holder_name, origin_policy,
                   transfer_date, transfer_status, status
      ORDER BY created_at, batch_name) AS rn
    FROM portfolio_moves) WHERE rn = 1
)
SELECT data_date, line, count(*) AS movements,
       count(*) FILTER (WHERE CAST(created_at AS DATE) > data_date) AS late,
       max(CASE WHEN CAST(created_at AS DATE) > data_date THEN date_diff('day', data_date, CAST(created_at AS DATE)) END)
         AS max_delay_days
FROM first GROUP BY data_date, line
