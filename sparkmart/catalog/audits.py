"""Audit a catalog for inconsistent metadata, orphaned relations and duplicates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from sparkmart.catalog.frames import (
    RELATION_KEY,
    CATALOG_COLUMN_KEY,
    CATALOG_RELATION_KEY,
    Catalog,
    normalize_relation,
    filter_by_schemas,
)
from sparkmart.functions.names import (
    TABLE,
    VIEW,
    normalize_name,
    preferred_kind,
    relation_kind,
)
from sparkmart.operators.joins import lookup
from sparkmart.operators.similarity import compute_set_fingerprints, find_similar_items

_STAGING_PREFIX = "TMP__"


def find_inconsistencies(catalog: Catalog) -> DataFrame:
    """Cross-check the four catalog DataFrames and return one row per relation and problem.

    These relations are missing or incomplete in the catalog report.
    """
    present = lit(True)
    listed_columns = catalog.columns.select(
        *CATALOG_COLUMN_KEY, "table_catalog", present.alias("is_listed")
    )
    column_details = catalog.column_details.select(
        *CATALOG_COLUMN_KEY, present.alias("is_detailed")
    )
    column_stats = (
        listed_columns.join(column_details, CATALOG_COLUMN_KEY, "full")
        .groupBy(*CATALOG_RELATION_KEY)
        .agg(
            count("*").alias("n_names"),
            count("is_listed").alias("n_listed"),
            count("is_detailed").alias("n_detailed"),
            count("table_catalog").alias("n_with_database"),
            F.min("table_catalog").alias("least_database"),
            F.max("table_catalog").alias("greatest_database"),
        )
    )
    tables = catalog.tables.select(
        *CATALOG_RELATION_KEY, "table_catalog", present.alias("has_row")
    )
    table_details = catalog.table_details.select(
        *CATALOG_RELATION_KEY, "column_count", present.alias("has_details")
    )
    relations = column_stats.join(tables, CATALOG_RELATION_KEY, "full").join(
        table_details, CATALOG_RELATION_KEY, "full"
    )

    n_detailed = zeroifnull("n_detailed")
    same_database = (
        (col("n_with_database") == col("n_listed"))
        & col("table_catalog").eqNullSafe(col("least_database"))
        & col("table_catalog").eqNullSafe(col("greatest_database"))
    )
    checks = {
        "no_table_row": col("has_row").isNull(),
        "no_details_row": col("has_details").isNull(),
        "no_columns": n_detailed == 0,
        "unmatched_columns": least("n_listed", "n_detailed") < col("n_names"),
        "count_differs": col("column_count") != n_detailed,
        "database_differs": col("has_row") & (col("n_listed") > 0) & ~same_database,
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return relations.select(*CATALOG_RELATION_KEY, explode(problems).alias("problem"))


def reconcile_models(models: DataFrame, tables: DataFrame) -> DataFrame:
    """Reconcile model targets with the existing tables and views in their target schemas.

    Return one row per normalized name, with n_models, built_as and the first matching state:
    'contested', 'unbuilt', 'leftover' (a staging table), 'orphan', 'wrong_kind' or 'ok'.
    """
    expected = models.where(col("schema_name").isNotNull()).select(
        *normalize_relation(*RELATION_KEY),
        (col("build_kind") == VIEW).alias("wants_view")
    )
    actual = filter_by_schemas(
        tables.where(relation_kind().isNotNull()), models
    ).select(*normalize_relation(), relation_kind().alias("kind"))
    by_relation = expected.unionByName(actual, allowMissingColumns=True).groupBy(
        *RELATION_KEY
    )
    n_models = count("wants_view")
    built_as = preferred_kind(col("kind"))
    state = (
        when(n_models > 1, "contested")
        .when(built_as.isNull(), "unbuilt")
        .when(
            (n_models == 0) & col("relation_name").startswith(_STAGING_PREFIX),
            "leftover",
        )
        .when(n_models == 0, "orphan")
        .when(
            built_as != when(bool_or("wants_view"), VIEW).otherwise(TABLE), "wrong_kind"
        )
        .otherwise("ok")
    )
    return by_relation.agg(
        n_models.alias("n_models"), built_as.alias("built_as"), state.alias("state")
    )


def find_similar_relations(
    columns: DataFrame, threshold: Fraction = Fraction(4, 5), min_columns: int = 5
) -> DataFrame:
    """Find relation pairs whose normalized column names have Jaccard similarity >= `threshold`.

    A group of n identical relations yields n(n-1)/2 pairs; `find_duplicate_groups` returns n rows.
    """
    return find_similar_items(_column_names(columns), threshold, min_columns).select(
        col("item_a.table_schema").alias("schema_a"),
        col("item_a.table_name").alias("name_a"),
        col("item_b.table_schema").alias("schema_b"),
        col("item_b.table_name").alias("name_b"),
        "n_shared",
        "n_union",
    )


def find_duplicate_groups(columns: DataFrame, min_columns: int = 5) -> DataFrame:
    """Find relations with identical column names, pairing each with the first in its group."""
    fingerprints = compute_set_fingerprints(_column_names(columns)).where(
        col("size") >= min_columns
    )
    groups = fingerprints.groupBy("identity").agg(
        F.min("item").alias("first"), count("*").alias("n_relations")
    )
    return lookup(
        fingerprints, groups.where(col("n_relations") > 1), ["identity"]
    ).select(
        "item.*",
        col("first.table_schema").alias("first_schema"),
        col("first.table_name").alias("first_name"),
        col("size").cast("int").alias("n_columns"),
        "n_relations",
    )


def _column_names(columns: DataFrame) -> DataFrame:
    return columns.select(
        struct(*CATALOG_RELATION_KEY).alias("item"),
        normalize_name("column_name").alias("token"),
    )
