SELECT batch_no, count(*) AS n_rows, count(*) - count(account_id) AS n_null,
       count(*) - count(DISTINCT journal_seq) AS n_repeats,
       count(*) FILTER (status NOT IN ('POSTED', 'PENDING', 'REVERSED')) AS n_unaccepted,
       count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM account_extracts))
           AS n_orphans
FROM postings
GROUP BY batch_no
