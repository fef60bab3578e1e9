SELECT unnest(CASE
           WHEN column_name IS NULL THEN ['entries', 'entries_plain', 'entries_v']
           ELSE ['entries', 'entries_v']
       END) AS name, *
FROM (VALUES
    ('comment', NULL, 'Holder''s rows'),
    ('label', NULL, 'Ledger'),
    ('column_comment', 'amount', 'Größe; in 100%'),
    ('column_heading', 'amount', 'Amount'),
    ('column_text', 'amount', 'Amount'),
    ('column_comment', 'memo', 'Free text')
) AS slots(slot, column_name, value)
