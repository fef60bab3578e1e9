"""Resolve the output columns of views and their subqueries, and trace them to source columns.

A `relation` here is a struct of schema_name, relation_name and `query`, which is 0 for a stored
relation or a view, and otherwise identifies one of that view's subqueries. All steps join the rows
from `parse_view_names` with each other and with the catalog's columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    get,
    lit,
    min_by,
    rank,
    row_number,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmart.catalog.frames import RELATION_KEY, normalize_relation
from sparkmart.catalog.view_tokens import OUTERMOST_SCOPE
from sparkmart.functions.names import normalize_name
from sparkmart.operators.frames import union_all
from sparkmart.operators.graphs import DEPENDENT, NODE, compute_distances
from sparkmart.operators.joins import join_many_to_many, lookup, split_by_bloom_filter
from sparkmart.workspace import checkpoint

_BLOCK_KEY = ["text", "block"]
_ITEM_KEY = ["text", "scope", "item"]
_LISTING_COLUMNS = ["source", "column", "position"]


def relation_struct(
    schema: Column, name: Column, query: Column | None = None
) -> Column:
    """Build the struct identifying a stored relation, a view or, given `query`, a view's subquery."""
    query = lit(0).cast("long") if query is None else query
    return struct(
        schema.alias(RELATION_KEY[0]), name.alias(RELATION_KEY[1]), query.alias("query")
    )


def scope_relation(scope: Column) -> Column:
    """Build the relation struct for a scope in the current row's view definition."""
    query = when(scope == OUTERMOST_SCOPE, 0).otherwise(xxhash64("text", scope))
    return relation_struct(*[col("view")[field] for field in RELATION_KEY], query)


def selects_all_columns() -> Column:
    """Check whether a `parse_view_names` row is a star, or a subquery that forms an entire block."""
    return col("role").eqNullSafe("star") | (col("place") == col("block"))


def resolve_sources(names: DataFrame) -> DataFrame:
    """Return each `source` that a query block reads, with its valid qualifiers in `called`.

    An unqualified name resolves to one of the view's CTEs, or otherwise to the view's schema.
    """
    base_name = try_element_at("parts", lit(-1))
    ctes = (
        names.where("clause = 'WITH'")
        .groupBy(*_ITEM_KEY)
        .agg(
            F.max(_when_role("title", base_name)).alias("own_name"),
            _body_scope().alias("body"),
        )
        .groupBy("text", "own_name")
        .agg(collect_list("body").alias("bodies"))
    )
    source_refs = names.where("role = 'source'").withColumn("own_name", base_name)
    # If several CTEs share a name, use the last one that starts before the reference.
    cte_scope = array_max(F.filter("bodies", lambda start: start < col("place")))
    inner_scope = coalesce("inner", when(size("parts") == 1, cte_scope))
    schema = coalesce(try_element_at("parts", lit(-2)), "view.schema_name")
    source = when(inner_scope.isNull(), relation_struct(schema, base_name)).otherwise(
        scope_relation(inner_scope)
    )
    return source_refs.join(ctes, ["text", "own_name"], "left").select(
        "view",
        *_BLOCK_KEY,
        "place",
        source.alias("source"),
        array_compact(array_distinct(array("alias", base_name, lit("")))).alias(
            "called"
        ),
    )


def resolve_outputs(
    names: DataFrame, sources: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return every query block's columns as `relation`, `output` and `position`, with their lineage.

    A column comes from a select `item`, or for a star from a `source` and its `column`. `listing`
    holds the catalog's source, column and position. A star can be expanded once its origin is
    resolved, so each iteration handles one more level of stars, not counting pass-through ones.
    Stars in a dependency cycle are expanded from the catalog alone.
    """
    declared_names = checkpoint(_declared_names(names))
    outputs = []
    pending = _with_star_origins(checkpoint(_slots(names, sources)), declared_names)
    defined_relations = pending.select(col("relation").alias("source")).distinct()
    origins = pending.select(col("origin").alias("source")).distinct()
    # Every iteration rereads the listing, so filter it to star origins up front.
    listing = checkpoint(listing.join(origins, "source", "left_semi"))
    resolved = [checkpoint(listing.join(defined_relations, "source", "left_anti"))]
    n_pending = pending.count()
    while True:
        unresolved = pending.select(col("relation").alias("origin")).distinct()
        blocked = (
            lookup(pending, unresolved, ["origin"], "left_semi")
            .select("relation")
            .distinct()
        )
        deferred = checkpoint(pending.join(blocked, "relation", "left_semi"))
        if (n_deferred := deferred.count()) == n_pending:
            cycle_columns = listing.join(
                unresolved.toDF("source"), "source", "left_semi"
            )
            return union_all(
                [
                    *outputs,
                    _expand_stars(
                        pending, union_all([*resolved, cycle_columns]), declared_names
                    ),
                ]
            )
        ready = pending.join(blocked, "relation", "left_anti")
        outputs.append(_expand_stars(ready, union_all(resolved), declared_names))
        if n_deferred == 0:
            return union_all(outputs)
        resolved.append(outputs_to_listing(outputs[-1]))
        pending, n_pending = deferred, n_deferred


def outputs_to_listing(outputs: DataFrame) -> DataFrame:
    """Convert the result of `resolve_outputs` to the schema of `catalog_listing`."""
    return (
        outputs.select("relation", "output", "position")
        .distinct()
        .toDF(*_LISTING_COLUMNS)
    )


def catalog_listing(columns: DataFrame) -> DataFrame:
    """Return the catalog's columns as source, column and position."""
    projection = [
        relation_struct(*normalize_relation()),
        normalize_name("column_name"),
        "ordinal_position",
    ]
    return columns.select(*projection).toDF(*_LISTING_COLUMNS)


def resolve_column_references(
    names: DataFrame, sources: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the references that resolve to a column, with its `source` and `column`.

    A name is looked up in the sources of its own block first, then in the nearest enclosing block.
    """
    name_keys = ["qualifier", "column"]
    visible = join_many_to_many(
        sources.drop("view", "place"), listing.drop("position"), ["source"]
    )
    visible = visible.withColumn("qualifier", explode("called")).drop("called")
    references = names.where("role = 'mention'").select(
        "view",
        *_ITEM_KEY,
        "block",
        coalesce(try_element_at("parts", lit(-2)), lit("")).alias("qualifier"),
        element_at("parts", -1).alias("column"),
    )
    # A view references few of its visible columns, so filter out the rest before the shuffle.
    _, visible = split_by_bloom_filter(visible, references, ["text", *name_keys])
    references = references.repartition(*_BLOCK_KEY, *name_keys).distinct()
    joined = checkpoint(references.join(visible, [*_BLOCK_KEY, *name_keys], "left"))

    # Only blocks with subqueries enclose other blocks, and the last subquery bounds them all.
    enclosing_blocks = (
        names.where("role = 'subquery'")
        .groupBy(*_BLOCK_KEY)
        .agg(F.max("place").alias("end"))
    )
    outer_columns = visible.join(enclosing_blocks, _BLOCK_KEY).withColumnRenamed(
        "block", "start"
    )
    innermost_first = Window.partitionBy(*_BLOCK_KEY, *name_keys).orderBy(desc("start"))
    correlated = (
        joined.where("source IS NULL")
        .drop("source")
        .join(outer_columns, ["text", *name_keys])
        .where("block BETWEEN start AND end")
        .withColumn("rank", rank().over(innermost_first))
        .where("rank = 1")
    )
    return joined.where("source IS NOT NULL").unionByName(
        correlated.select(*joined.columns)
    )


def _slots(names: DataFrame, sources: DataFrame) -> DataFrame:
    """Return all select list entries: one row with a `name`, or for a star one row per `source`."""
    key_columns = [scope_relation(col("scope")).alias("relation"), *_ITEM_KEY, "block"]
    is_star = col("role").eqNullSafe("star")
    is_named = expr("role = 'alias' OR role = 'mention' AND is_whole_item")
    items = names.where("clause = 'SELECT' AND ends_item").where(~is_star)
    items = items.select(
        *key_columns, when(is_named, element_at("parts", -1)).alias("name")
    )

    qualifier = coalesce(try_element_at("parts", lit(-2)), lit("")).alias("qualifier")
    stars = names.where(selects_all_columns()).select(*key_columns, qualifier)
    qualified_sources = sources.select(
        *_BLOCK_KEY, "place", "source", explode("called").alias("qualifier")
    )
    star_sources = stars.join(qualified_sources, [*_BLOCK_KEY, "qualifier"]).drop(
        "qualifier"
    )
    return items.unionByName(star_sources, allowMissingColumns=True)


def _with_star_origins(items: DataFrame, declared_names: DataFrame) -> DataFrame:
    """Add each star's `origin`: its source, traced through any pass-through `SELECT *` queries."""
    relations = items.groupBy("relation").agg(
        count("*").alias("n"), F.max("source").alias(NODE)
    )
    passthroughs = relations.where("n = 1 AND node IS NOT NULL").join(
        declared_names, "relation", "left_anti"
    )
    edges = checkpoint(passthroughs.select(NODE, col("relation").alias(DEPENDENT)))
    roots = edges.select(NODE).subtract(edges.select(DEPENDENT))
    origins = compute_distances(
        checkpoint(roots.withColumn("origin", col(NODE))), edges
    )
    origins = origins.select(col(NODE).alias("source"), "origin")
    traced = lookup(items, origins, ["source"], "left")
    return checkpoint(traced.withColumn("origin", coalesce("origin", "source")))


def _declared_names(names: DataFrame) -> DataFrame:
    """Return the column lists of views and CTEs as text, relation, position and `declared`."""
    item_window = Window.partitionBy(*_ITEM_KEY)
    scope = coalesce(_body_scope().over(item_window), lit(OUTERMOST_SCOPE))
    declarations = names.where("role IN ('declared', 'body')").select(
        "text",
        scope_relation(scope).alias("relation"),
        row_number().over(item_window.orderBy("place")).alias("position"),
        _when_role("declared", get("parts", 0)).alias("declared"),
    )
    return declarations.where("declared IS NOT NULL")


def _expand_stars(
    items: DataFrame, listing: DataFrame, declared_names: DataFrame
) -> DataFrame:
    """Expand stars and name the columns by position, from the declared list or the first block.

    Positions are unknown after a star over a relation missing from `listing`. A column that would
    be named by position then keeps its own name and is flagged with `is_guessed`.
    """
    listing = listing.withColumnRenamed("source", "origin")
    origin_columns = checkpoint(
        listing.join(items.select("origin").distinct(), "origin", "left_semi")
    )
    widths = origin_columns.groupBy("origin").agg(F.max("position").alias("width"))
    width = when(col("source").isNull(), 1).otherwise(col("width"))
    preceding_window = Window.partitionBy(*_BLOCK_KEY).orderBy("item", "place")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    is_offset_known = count_if(width.isNull()).over(preceding_window) == 0
    offset = when(is_offset_known, zeroifnull(F.sum(width).over(preceding_window)))
    with_offsets = checkpoint(
        lookup(items, widths, ["origin"], "left").withColumn("offset", offset)
    )
    columns = with_offsets.where("source IS NULL").withColumn("position", lit(1))
    star_columns = join_many_to_many(
        with_offsets.where("source IS NOT NULL"), origin_columns, ["origin"]
    )
    columns = columns.unionByName(star_columns, allowMissingColumns=True)
    columns = columns.withColumn(
        "position", (col("offset") + col("position")).cast("int")
    )

    original_name = coalesce("name", "column")
    relation_keys = ["text", "relation"]
    first_block_name = min_by(original_name, "block").over(
        Window.partitionBy(*relation_keys, "position")
    )
    # Databases use the position as the name of an unnamed column.
    positional_name = coalesce(
        "declared", first_block_name, col("position").cast("string")
    )
    is_position_unknown = col("position").isNull()
    outputs = columns.join(declared_names, [*relation_keys, "position"], "left").select(
        "relation",
        *_ITEM_KEY,
        "source",
        "column",
        "position",
        when(is_position_unknown, original_name)
        .otherwise(positional_name)
        .alias("output"),
        is_position_unknown.alias("is_guessed"),
    )
    return checkpoint(outputs)


def _when_role(role: str, value: Column) -> Column:
    return when(col("role") == role, value)


def _body_scope() -> Column:
    return F.max(_when_role("body", col("inner")))
