WITH refreshed AS (
    SELECT * FROM postings WHERE batch_no < (SELECT max(batch_no) FROM postings)
)
SELECT * FROM refreshed
UNION ALL
SELECT *
FROM postings
WHERE NOT EXISTS (SELECT 1 FROM refreshed)
   OR updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM refreshed)
