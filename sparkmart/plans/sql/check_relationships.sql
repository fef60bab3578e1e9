SELECT *
FROM postings
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_extracts)
