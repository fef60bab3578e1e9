SELECT DISTINCT * FROM postings
