-- Latest version per movement key stays live; the rest go to history under run 1.
SELECT id,
       CASE WHEN operation_code IS NULL OR rn = 1 THEN 'live' ELSE 'history' END AS place,
       CASE WHEN operation_code IS NULL OR rn = 1 THEN NULL ELSE CAST(1 AS BIGINT) END AS archived_by
FROM (SELECT *, row_number() OVER (
        PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
        ORDER BY data_date DESC, id DESC) AS rn
      FROM receipt_moves)
