SELECT * FROM postings WHERE account_id IS NULL
