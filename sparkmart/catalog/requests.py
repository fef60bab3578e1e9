"""Resolve batches of lookup and maintenance requests against a catalog using joins.

A request has request_id, request_kind, schema_name and relation_name, and for some kinds to_schema
and to_name, or column_name and new_type. Each is resolved independently against the unchanged
catalog, and nothing is executed. Names are normalized for comparison, and a null name never matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    greatest,
    lit,
    posexplode,
    rtrim,
    struct,
    trim,
    when,
    zeroifnull,
)

from sparkmart.catalog.frames import (
    RELATION_KEY,
    CATALOG_COLUMN_KEY,
    CATALOG_RELATION_KEY,
    TYPE_SIZE_COLUMNS,
    normalize_relation,
    relation_kinds,
)
from sparkmart.functions.declared_types import (
    capacity,
    type_change_risk,
    parse_capacity,
)
from sparkmart.functions.names import (
    NONE,
    TABLE,
    VIEW,
    double_quote,
    normalize_name,
    relation_kind,
)
from sparkmart.functions.view_text import after_view_name
from sparkmart.operators.joins import join_dimension, join_many_to_many, lookup
from sparkmart.operators.ordering import get_max_group_size, with_group_row_numbers
from sparkmart.workspace import checkpoint

_NAME_COLUMNS = ["schema_name", "relation_name", "to_schema", "to_name", "column_name"]
_COLUMN_ORDER = ["ordinal_position", *CATALOG_COLUMN_KEY]


def filter_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds, with all name columns normalized."""
    filtered = requests.where(col("request_kind").isin(*kinds))
    return filtered.withColumns({name: normalize_name(name) for name in _NAME_COLUMNS})


def count_matching_schemas(requests: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count the catalog entries matching each create or drop schema request, as schema_exist."""
    schema_counts = schemas.groupBy(
        normalize_name("schema_name").alias("schema_name")
    ).count()
    schema_requests = filter_requests(requests, "create_schema", "drop_schema")
    return lookup(schema_requests, schema_counts, ["schema_name"], "left").select(
        "request_id", zeroifnull("count").alias("schema_exist")
    )


def resolve_describe_requests(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the relation's columns and types for each describe request, numbered in column order.

    A request without a schema returns the columns of all relations with that name.
    """
    # Also key each column by the empty schema so that this remains an equi-join.
    schemas = explode(array_distinct(array(normalize_name("table_schema"), lit(""))))
    catalog_columns = columns.withColumn("relation_name", normalize_name("table_name"))
    describes = filter_requests(requests, "describe").select(
        "request_id", *RELATION_KEY
    )
    matches = join_many_to_many(
        describes.fillna({"schema_name": ""}),
        catalog_columns.withColumn("schema_name", schemas),
        RELATION_KEY,
    )
    max_columns = get_max_group_size(catalog_columns, ["relation_name"])
    return _add_position_per_request(matches, _COLUMN_ORDER, max_columns).select(
        "request_id",
        "position",
        trim("column_name").alias("name"),
        trim("data_type").alias("type"),
        *TYPE_SIZE_COLUMNS,
    )


def resolve_drop_requests(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return drop_as for each drop request: 'table', 'view', or 'none' if it would be a no-op."""
    joined = lookup(
        filter_requests(requests, "drop"), relation_kinds(tables), RELATION_KEY, "left"
    )
    return joined.select(
        "request_id", *RELATION_KEY, coalesce("kind", lit(NONE)).alias("drop_as")
    )


def resolve_rename_requests(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return source_type, new_schema, new_name and target_taken for each rename request.

    A table stays in its schema, while a view moves if the request specifies another schema.
    """
    kinds = relation_kinds(tables)
    kind = col("kind")
    new_schema = when(kind == TABLE, col("schema_name")).when(
        kind == VIEW, coalesce("to_schema", "schema_name")
    )
    targets = lookup(
        filter_requests(requests, "rename"), kinds, RELATION_KEY, "left"
    ).select(
        "request_id",
        coalesce(kind, lit(NONE)).alias("source_type"),
        new_schema.alias("new_schema"),
        when(kind.isNotNull(), col("to_name")).alias("new_name"),
    )
    existing = kinds.select(*RELATION_KEY, lit(True)).toDF(
        "new_schema", "new_name", "target_taken"
    )
    return lookup(targets, existing, ["new_schema", "new_name"], "left").fillna(
        False, "target_taken"
    )


def plan_view_recreations(
    requests: DataFrame, tables: DataFrame, views: DataFrame
) -> DataFrame:
    """Build CREATE and DROP statements per view rename, for databases that can't rename views.

    create_statement recreates the stored query, including any column list, under the new name.
    Identifiers are quoted, and existing objects keep their catalog spelling. If the definition is
    missing or its header can't be parsed, both statements are null so that nothing is dropped.
    Requests whose new name is missing, blank or already in use are excluded.
    """
    valid_renames = resolve_rename_requests(requests, tables).where(
        (col("source_type") == VIEW) & (col("new_name") != "") & ~col("target_taken")
    )
    renames = valid_renames.join(filter_requests(requests, "rename"), "request_id")
    # Deduplicate views by normalized name, keeping the one whose stored name sorts first.
    first_view = F.min(struct(*CATALOG_RELATION_KEY, "view_definition")).alias("stored")
    definitions = views.groupBy(*normalize_relation()).agg(first_view)
    schema, name = (rtrim(col("stored")[field]) for field in CATALOG_RELATION_KEY)
    is_same_schema = col("new_schema").isin("", col("schema_name"))
    new_schema = when(is_same_schema, schema).otherwise(col("new_schema"))
    header = format_string(
        "CREATE VIEW %s.%s ", double_quote(new_schema), double_quote("new_name")
    )
    create_sql = concat(header, after_view_name("stored.view_definition"))
    drop_sql = format_string(
        "DROP VIEW %s.%s", double_quote(schema), double_quote(name)
    )
    statements = lookup(renames, definitions, RELATION_KEY, "left").withColumn(
        "create", create_sql
    )
    return statements.select(
        "request_id",
        col("create").alias("create_statement"),
        when(col("create").isNotNull(), drop_sql).alias("drop_statement"),
    )


def plan_schema_drops(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """List the relations in each schema to be dropped, with that schema's first request_id.

    drop_as is 'none' for relation kinds that a drop doesn't remove and that would therefore block it.
    """
    drops_by_schema = filter_requests(requests, "drop_schema").groupBy("schema_name")
    first_requests = checkpoint(
        drops_by_schema.agg(F.min("request_id").alias("request_id"))
    )
    relations = tables.withColumn("schema_name", normalize_name("table_schema"))
    return join_dimension(relations, first_requests, ["schema_name"]).select(
        *CATALOG_RELATION_KEY,
        coalesce(relation_kind(), lit(NONE)).alias("drop_as"),
        "request_id",
    )


def filter_valid_retypes(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Return retype requests that specify a new type and a column that exists in the catalog."""
    existing = columns.select(
        *normalize_relation(), normalize_name("column_name").alias("column_name")
    )
    retypes = filter_requests(requests, "retype").where(col("new_type").isNotNull())
    return retypes.join(existing, existing.columns, "left_semi").select(
        "request_id", *RELATION_KEY, "column_name", "new_type"
    )


def plan_retyped_layouts(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the resulting column layout for each retype request, with the retyped column last."""
    retypes = filter_valid_retypes(requests, columns).withColumnRenamed(
        "column_name", "retyped"
    )
    catalog_columns = columns.select("*", *normalize_relation())
    layouts = join_many_to_many(
        checkpoint(retypes), catalog_columns, RELATION_KEY
    ).withColumn("is_retyped", normalize_name("column_name") == col("retyped"))
    max_columns = get_max_group_size(
        columns.select(*normalize_relation()), RELATION_KEY
    )
    data_type = when(col("is_retyped"), col("new_type")).otherwise(trim("data_type"))
    return _add_position_per_request(
        layouts, ["is_retyped", *_COLUMN_ORDER], max_columns
    ).select(
        "request_id",
        "position",
        trim("column_name").alias("column_name"),
        col("ordinal_position").alias("old_position"),
        data_type.alias("data_type"),
    )


def retype_risks(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Classify the risk for each retype request and matching column, based on declared types.

    The risk is 'none' if every value is guaranteed to fit, 'narrows' if the new type is in the same
    family but smaller, and 'converts' otherwise. The last two require validating the stored values.
    """
    retypes = filter_requests(requests, "retype").where(col("new_type").isNotNull())
    catalog_columns = columns.select(
        *normalize_relation(),
        normalize_name("column_name").alias("column_name"),
        trim("data_type").alias("old_type"),
        *TYPE_SIZE_COLUMNS,
    )
    old = capacity(normalize_name("old_type"), *map(col, TYPE_SIZE_COLUMNS))
    new = parse_capacity("new_type")
    return (
        retypes.join(catalog_columns, [*RELATION_KEY, "column_name"])
        .withColumns({"old": old, "new": new})
        .select(
            "request_id",
            "old_type",
            "new_type",
            type_change_risk("old", "new").alias("risk"),
        )
    )


def find_append_mismatches(requests: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the positions where source and target columns mismatch for each append request.

    The problem is the first applicable of 'no_source', 'no_target', 'name', 'type' and 'narrower'.
    Requests with an unknown source or target are excluded. Each pair of relations is compared once,
    regardless of how many requests reference it.
    """
    pair = struct(
        struct(*RELATION_KEY).alias("source"),
        struct(*normalize_relation("to_schema", "to_name")).alias("target"),
    )
    appends = filter_requests(requests, "append").select(
        "request_id", pair.alias("pair")
    )
    pairs = appends.groupBy("pair").agg(F.min("request_id").alias("pair_id"))
    mismatches = checkpoint(
        _find_positional_mismatches(_get_source_and_target_columns(pairs, columns))
    )
    request_pairs = lookup(appends, pairs, ["pair"]).drop("pair")
    return join_many_to_many(request_pairs, mismatches, ["pair_id"]).drop("pair_id")


def _get_source_and_target_columns(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each pair_id's source and target columns as is_target, ordinal_position and shape."""
    sides = posexplode(array("pair.source", "pair.target")).alias("side", "relation")
    relations = pairs.select("pair_id", sides).select(
        "pair_id", (col("side") == 1).alias("is_target"), "relation.*"
    )
    column_spec = struct(
        normalize_name("column_name").alias("name"),
        normalize_name("data_type").alias("type"),
        *TYPE_SIZE_COLUMNS,
    ).alias("shape")
    pair_columns = join_many_to_many(
        relations, columns.select("*", *normalize_relation()), RELATION_KEY
    )
    return checkpoint(
        pair_columns.select("pair_id", "is_target", "ordinal_position", column_spec)
    )


def _find_positional_mismatches(pair_columns: DataFrame) -> DataFrame:
    is_target = col("is_target")
    join_keys = ["pair_id", "ordinal_position"]
    sources = pair_columns.where(~is_target).select(
        *join_keys, col("shape").alias("source")
    )
    targets = pair_columns.where(is_target).select(
        *join_keys, col("shape").alias("target")
    )
    source, target = col("source"), col("target")
    is_narrower = greatest(*[target[size] < source[size] for size in TYPE_SIZE_COLUMNS])
    problem = (
        when(source.isNull(), "no_source")
        .when(target.isNull(), "no_target")
        .when(source["name"] != target["name"], "name")
        .when(source["type"] != target["type"], "type")
        .when(is_narrower, "narrower")
    )
    compared = sources.join(targets, join_keys, "full").select(
        *join_keys,
        source["name"].alias("source_column"),
        target["name"].alias("target_column"),
        problem.alias("problem"),
    )
    sides = pair_columns.groupBy("pair_id").agg(
        (F.min(is_target) < F.max(is_target)).alias("has_both")
    )
    mismatches = compared.where(col("problem").isNotNull())
    return lookup(
        mismatches, sides.where("has_both"), ["pair_id"], "left_semi"
    ).distinct()


def _add_position_per_request(
    rows: DataFrame, order_by: list[str], largest: int
) -> DataFrame:
    numbered = with_group_row_numbers(
        rows, "position", within=["request_id"], order_by=order_by, largest=largest
    )
    return numbered.withColumn("position", col("position").cast("int"))
