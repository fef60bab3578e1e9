WITH totals(column_name, n_values, total) AS (
    SELECT 'posting_id', count(posting_id), sum(posting_id::DECIMAL(38, 2)) FROM postings
    UNION ALL SELECT 'account_id', count(account_id), sum(account_id::DECIMAL(38, 2)) FROM postings
    UNION ALL SELECT 'unit_count', count(unit_count), sum(unit_count::DECIMAL(38, 2)) FROM postings
    UNION ALL SELECT 'amount', count(amount), sum(amount::DECIMAL(38, 2)) FROM postings
), relations(place, name, table_type, column_names) AS (
    VALUES ('home', 'entries', 'table', ['account_id', 'unit_count', 'amount', 'posting_id']),
           ('home', 'archive', 'table', ['posting_id', 'account_id', 'unit_count', 'amount']),
           ('away', 'ledger_v', 'view', ['posting_id', 'account_id', 'unit_count', 'amount'])
)
SELECT place, name, table_type, column_name,
       list_position(column_names, column_name) AS column_index,
       if(name = 'ledger_v' AND column_name = 'account_id', 'Holder', NULL) AS column_comment,
       n_values, total
FROM relations, totals
