-- Collections held in order status, to be set back to pending issue.
SELECT id, operation_code, receipt_no, move_no, status, 'PTE_EMIS' AS new_status FROM receipt_moves
WHERE status = 'ENV_ORDER' AND move_type = '13' AND situation = '12'
