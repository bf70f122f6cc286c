-- Open alerts stored in [2026-07-14 07:30, 2026-07-15 07:30).
SELECT * FROM fraud_alerts
WHERE status = 'new' AND created_at >= TIMESTAMP '2026-07-14 07:30:00' AND created_at < TIMESTAMP '2026-07-15 07:30:00'
