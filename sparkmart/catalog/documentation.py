"""Plan documentation updates and report drift and coverage across all models.

A model has model_id, schema_name, relation_name, description, meta.short_description, the flags
persist_relation_docs and persist_column_docs, and column_docs, a list of (name, description,
short_description).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    format_string,
    inline,
    lit,
    posexplode,
    replace,
    try_divide,
    when,
)

from sparkmart.catalog.frames import RELATION_KEY, normalize_relation
from sparkmart.functions.names import double_quote, normalize_name
from sparkmart.functions.text import trim_to_null
from sparkmart.operators.docs import (
    COLUMN_COMMENT,
    COLUMN_HEADING,
    COLUMN_TEXT,
    COMMENT,
    LABEL,
)
from sparkmart.operators.frames import latest_per_key

# SQL template for each doc field, formatted with the object name and the text.
_STATEMENTS = {
    COMMENT: "COMMENT ON TABLE %s IS '%s'",
    LABEL: "LABEL ON TABLE %s IS '%s'",
    COLUMN_COMMENT: "COMMENT ON COLUMN %s IS '%s'",
    COLUMN_HEADING: "LABEL ON COLUMN %s IS '%s'",
    COLUMN_TEXT: "LABEL ON COLUMN %s TEXT IS '%s'",
}


def plan_doc_entries(models: DataFrame) -> DataFrame:
    """Return the doc fields `persist_docs` would write: model_id, slot, column_name and value.

    An empty string is skipped for a relation but clears the field for a column. If a model lists
    a column more than once, the last entry takes precedence.
    """
    relation_fields = {COMMENT: "description", LABEL: "meta.short_description"}
    column_fields = {
        COLUMN_COMMENT: "description",
        COLUMN_HEADING: "short_description",
        COLUMN_TEXT: "short_description",
    }
    relation_entries = (
        models.where("persist_relation_docs")
        .select("model_id", lit(None).alias("column_name"), _slots(relation_fields))
        .where(col("value") != "")
    )
    column_docs = (
        models.where("persist_column_docs")
        .select("model_id", posexplode("column_docs").alias("place", "entry"))
        .select(
            "model_id",
            normalize_name("entry.name").alias("column_name"),
            "place",
            "entry.*",
        )
        .where(col("column_name").isNotNull())
        .drop("name")
    )
    column_entries = (
        latest_per_key(column_docs, ["model_id", "column_name"], ["place"])
        .select("model_id", "column_name", _slots(column_fields))
        .where(col("value").isNotNull())
    )
    return column_entries.unionByName(relation_entries).select(
        "model_id", "slot", "column_name", "value"
    )


def build_doc_statements(models: DataFrame) -> DataFrame:
    """Build a statement per planned doc field, for databases with COMMENT ON and LABEL ON.

    Identifiers and text are quoted and escaped to prevent SQL injection. Models without a schema
    are skipped.
    """
    targets = models.select("model_id", *normalize_relation(*RELATION_KEY)).dropna()
    entries = plan_doc_entries(models).join(targets, "model_id")
    qualified_name = concat_ws(
        ".", *[double_quote(part) for part in [*RELATION_KEY, "column_name"]]
    )
    escaped_text = replace("value", lit("'"), lit("''"))
    statements = [
        when(
            col("slot") == field, format_string(template, qualified_name, escaped_text)
        )
        for field, template in _STATEMENTS.items()
    ]
    return entries.withColumn("statement", coalesce(*statements)).drop(
        "value", *RELATION_KEY
    )


def find_label_drift(
    models: DataFrame, table_details: DataFrame, column_details: DataFrame
) -> DataFrame:
    """Find catalog labels (`stored`) that differ from the model's short description (`wanted`).

    column_name is null for relation-level labels. Leading and trailing spaces are ignored, and
    objects missing from the catalog are skipped.
    """
    targets = models.select(
        "model_id", *normalize_relation(*RELATION_KEY), "meta", "column_docs"
    )
    relation_labels = targets.select(
        "model_id",
        *RELATION_KEY,
        trim_to_null("meta.short_description").alias("wanted"),
    ).join(
        table_details.select(
            *normalize_relation(), trim_to_null("table_text").alias("stored")
        ),
        RELATION_KEY,
    )
    expected_column_labels = targets.select(
        "model_id", *RELATION_KEY, inline("column_docs")
    ).select(
        "model_id",
        *RELATION_KEY,
        normalize_name("name").alias("column_name"),
        trim_to_null("short_description").alias("wanted"),
    )
    stored_column_labels = column_details.select(
        *normalize_relation(),
        normalize_name("column_name").alias("column_name"),
        trim_to_null("column_text").alias("stored"),
    )
    column_labels = expected_column_labels.join(
        stored_column_labels, [*RELATION_KEY, "column_name"]
    )
    return (
        column_labels.unionByName(relation_labels, allowMissingColumns=True)
        .where(col("wanted").isNotNull() & ~col("wanted").eqNullSafe(col("stored")))
        .select("model_id", "column_name", "wanted", "stored")
        .distinct()
    )


def label_coverage(table_details: DataFrame, column_details: DataFrame) -> DataFrame:
    """Return the total and labelled counts of relations and columns per schema."""

    def flag_labelled(details: DataFrame, label_col: str, flag_col: str) -> DataFrame:
        schema = normalize_name("table_schema").alias("schema_name")
        return details.select(
            schema, trim_to_null(label_col).isNotNull().alias(flag_col)
        )

    label_flags = flag_labelled(table_details, "table_text", "relation").unionByName(
        flag_labelled(column_details, "column_text", "column"), allowMissingColumns=True
    )
    return label_flags.groupBy("schema_name").agg(
        count("relation").alias("n_relations"),
        count_if("relation").alias("n_labelled_relations"),
        count("column").alias("n_columns"),
        count_if("column").alias("n_labelled_columns"),
        try_divide(count_if("column"), count("column")).alias("column_share"),
    )


def _slots(field_sources: dict[str, str]) -> Column:
    map_args = [
        arg
        for field, source_col in field_sources.items()
        for arg in (lit(field), col(source_col))
    ]
    return explode(create_map(*map_args)).alias("slot", "value")
