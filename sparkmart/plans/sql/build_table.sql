SELECT DISTINCT *, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month
FROM postings
WHERE status = 'POSTED' AND booked_at IS NOT NULL
