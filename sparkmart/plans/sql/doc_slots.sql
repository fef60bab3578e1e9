WITH entries AS (
    SELECT model_id, upper(trim(entry.name, ' ')) AS column_name, entry.description,
           entry.short_description
    FROM (
        SELECT model_id, unnest(column_docs) AS entry, generate_subscripts(column_docs, 1) AS place
        FROM model_specs
        WHERE persist_column_docs
    )
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, column_name ORDER BY place DESC) = 1
), slots(model_id, slot, column_name, value) AS (
    SELECT model_id, 'column_comment', column_name, description FROM entries
    UNION ALL
    SELECT model_id, 'column_heading', column_name, short_description FROM entries
    UNION ALL
    SELECT model_id, 'column_text', column_name, short_description FROM entries
    UNION ALL
    SELECT model_id, 'comment', NULL, nullif(description, '')
    FROM model_specs
    WHERE persist_relation_docs
    UNION ALL
    SELECT model_id, 'label', NULL, nullif(meta.short_description, '')
    FROM model_specs
    WHERE persist_relation_docs
)
SELECT * FROM slots WHERE value IS NOT NULL
