"""Column-level lineage: find the views and view columns that depend on a column.

Lineage is traced through expressions, aliases, wildcards, joins, unions, subqueries, CTEs and
explicit column lists. A view that uses any other construct is flagged and assumed to depend on
every column of its source relations, so unsupported SQL is never reported as unaffected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    conv,
    count_if,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from sparkmart.catalog import view_columns
from sparkmart.catalog.frames import RELATION_KEY
from sparkmart.catalog.view_columns import relation_struct, scope_relation
from sparkmart.catalog.view_tokens import parse_view_names
from sparkmart.operators.frames import union_all
from sparkmart.operators.graphs import DEPENDENT, NODE, compute_distances
from sparkmart.operators.joins import join_dimension, join_many_to_many, lookup
from sparkmart.workspace import checkpoint


def find_column_dependents(
    changed: DataFrame, views: DataFrame, columns: DataFrame
) -> DataFrame:
    """Find the views and view columns affected by a cascading drop of each `changed` column.

    `changed` holds the normalized schema_name, relation_name and column_name of columns present
    in `columns`. Each input row is returned with view_schema, view_name, view_column and distance
    (the number of views on the shortest path):

    - once with a null view_column for each view that would be dropped, because it references the
      column anywhere or reads another view that would be dropped;
    - once for each view column derived from it.

    `is_resolved` is false if a view's lineage couldn't be fully traced. In that case, other
    columns of that view and of its downstream views may also depend on the column.
    """
    column_key = [*RELATION_KEY, "column_name"]
    changed, names = checkpoint(changed), checkpoint(parse_view_names(views))
    sources = checkpoint(view_columns.resolve_sources(names))
    relevant_views = _views_to_trace(changed, names, sources)
    sources = checkpoint(join_dimension(sources, relevant_views, ["view"]))
    codes = _build_relation_codes(relevant_views, sources)
    names = checkpoint(
        _encode_relations(
            join_dimension(names, relevant_views, ["view"]), "view", codes
        )
    )
    sources = checkpoint(
        _encode_relations(_encode_relations(sources, "view", codes), "source", codes)
    )
    catalog_columns = checkpoint(
        _encode_relations(view_columns.catalog_listing(columns), "source", codes)
    )
    outputs = view_columns.resolve_outputs(names, sources, catalog_columns)
    names, sources = (
        df.where("is_exposed").drop("is_exposed") for df in (names, sources)
    )
    inferred_views = outputs.where("is_guessed").select(
        _parent_view(col("relation")).alias("view")
    )
    unresolved_views = checkpoint(
        names.where("is_doubtful").select("view").union(inferred_views).distinct()
    )

    start_nodes = changed.select(
        *column_key, relation_struct(*map(col, RELATION_KEY)).alias("source")
    )
    start_nodes = _encode_relations(start_nodes, "source", codes)
    start_nodes = checkpoint(
        start_nodes.withColumn(NODE, _node(col("source"), col("column_name")))
    )
    assumed_deps = join_many_to_many(
        start_nodes, sources.join(unresolved_views, "view"), ["source"]
    )
    lineage_edges = _flows(names, sources, outputs, catalog_columns).union(
        assumed_deps.select(NODE, _view_node())
    )
    view_edges = _build_view_edges(lineage_edges, start_nodes, names)
    reachable = compute_distances(
        start_nodes.drop("source"), view_edges, reaches_little=True
    ).select(
        *column_key,
        _parent_view(col("node.relation")).alias("view"),
        col("node.column").alias("view_column"),
        "distance",
    )
    flagged = lookup(
        reachable,
        unresolved_views.withColumn("is_resolved", lit(False)),
        ["view"],
        "left",
    )
    dependents = lookup(
        flagged.withColumn("code", col("view.relation_name")), codes, ["code"]
    ).select(
        *column_key,
        col("full_name.schema_name").alias("view_schema"),
        col("full_name.relation_name").alias("view_name"),
        "view_column",
        "distance",
        col("is_resolved").isNull().alias("is_resolved"),
    )
    return join_many_to_many(changed, checkpoint(dependents), column_key)


def _views_to_trace(
    changed: DataFrame, names: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return potentially affected views (`is_exposed`) and views with columns visible to them.

    Both sets come from the small relation-level graph, which prunes all other views before any
    column-level join. A change affects a view that reads the changed relation by column name, by
    wildcard, or through an unsupported construct. Visible columns are those of a view's sources,
    including the columns those sources select by wildcard.
    """
    dependencies = sources.where("source.query = 0").select(
        "view", _parent_view(col("source")).alias(NODE)
    )
    dependencies = checkpoint(dependencies.distinct())
    has_star = count_if(view_columns.selects_all_columns()) > 0
    may_read_any_column = has_star | bool_or("is_doubtful")
    view_flags = names.groupBy("view").agg(
        has_star.alias("has_star"), may_read_any_column.alias("is_open")
    )
    view_flags = checkpoint(view_flags)
    changes_by_relation = changed.groupBy(struct(*RELATION_KEY).alias(NODE))
    consumers = lookup(
        dependencies,
        changes_by_relation.agg(collect_set("column_name").alias("wanted")),
        [NODE],
    )
    consumers = checkpoint(
        consumers.join(view_flags, "view").select("view", "is_open", "wanted")
    )
    candidate_refs = consumers.where("NOT is_open").select(
        "view", explode("wanted").alias("column")
    )
    column_refs = names.where("role = 'mention'").withColumn(
        "column", element_at("parts", -1)
    )
    matched_by_name = _semi_join(
        column_refs.select("view", "column"), candidate_refs
    ).select("view")
    directly_affected = checkpoint(
        consumers.where("is_open").select("view").union(matched_by_name).distinct()
    )

    view_edges = checkpoint(
        lookup(
            dependencies,
            view_flags.select(col("view").alias(NODE)),
            [NODE],
            "left_semi",
        )
    )
    affected = _with_reachable_views(directly_affected, view_edges.select(NODE, "view"))
    upstream = view_edges.join(affected, "view", "left_semi").select(NODE)
    wildcard_edges = checkpoint(
        view_edges.join(view_flags.where("has_star"), "view", "left_semi")
    )
    relevant_views = _with_reachable_views(
        checkpoint(affected.union(upstream)), wildcard_edges.select("view", NODE)
    )
    flagged = relevant_views.join(
        affected.withColumn("is_exposed", lit(True)), "view", "left"
    )
    return checkpoint(flagged.fillna(False))


def _with_reachable_views(views: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `views` and all views reachable via `edges`, directed from first column to second."""
    reachable = compute_distances(views.toDF(NODE), edges.toDF(NODE, DEPENDENT))
    return checkpoint(views.union(reachable.select(NODE)).distinct())


def _build_relation_codes(views: DataFrame, sources: DataFrame) -> DataFrame:
    """Map each view and source `full_name` to a short `code`, as names would dominate row size."""
    relations = views.select("view").union(sources.select(_parent_view(col("source"))))
    code = conv(monotonically_increasing_id().cast("string"), 10, 36)
    return checkpoint(relations.distinct().toDF("full_name").withColumn("code", code))


def _encode_relations(
    rows: DataFrame, relation_col: str, codes: DataFrame
) -> DataFrame:
    """Replace each relation's name with its code and blank its schema; drop rows with no code."""
    keyed = rows.withColumn("full_name", _parent_view(col(relation_col)))
    encoded = (
        col(relation_col)
        .withField(RELATION_KEY[0], lit(""))
        .withField(RELATION_KEY[1], col("code"))
    )
    joined = join_dimension(keyed, codes, ["full_name"])
    return joined.withColumn(relation_col, encoded).drop(*codes.columns)


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return join_dimension(rows, keys, keys.columns, "left_semi")


def _flows(
    names: DataFrame, sources: DataFrame, outputs: DataFrame, listed: DataFrame
) -> DataFrame:
    """Build lineage edges from each column to its derived columns and the views that use it."""
    item_key = ["text", "scope", "item"]
    known_columns = listed.union(
        view_columns.outputs_to_listing(outputs)
    ).dropDuplicates(["source", "column"])
    known_columns = checkpoint(known_columns)
    column_refs = view_columns.resolve_column_references(names, sources, known_columns)
    scalar_subqueries = names.where("role = 'subquery' AND clause = 'SELECT'")
    scalar_subqueries = scalar_subqueries.select(
        *item_key, scope_relation(col("inner")).alias("source")
    )
    operands = column_refs.select(*item_key, "source", "column").unionByName(
        scalar_subqueries.join(known_columns, "source").drop("position")
    )
    derived = (
        outputs.where("source IS NULL")
        .drop("source", "column")
        .join(operands, item_key)
    )

    source_node = _node(col("source"), col("column"))
    output_node = _node(col("relation"), col("output"))
    wildcard_outputs = outputs.where("source IS NOT NULL")
    # A wildcard in a subquery only counts as using a column if the outer query uses it.
    top_level_outputs = wildcard_outputs.where("relation.query = 0")
    edges = [
        derived.where("output IS NOT NULL").select(source_node, output_node),
        wildcard_outputs.select(source_node, output_node),
        top_level_outputs.select(source_node, _node(col("relation"))),
        column_refs.select(source_node, _view_node()),
        sources.where("source.query = 0").select(_node(col("source")), _view_node()),
    ]
    return union_all(df.toDF(NODE, DEPENDENT) for df in edges)


def _build_view_edges(
    edges: DataFrame, start_nodes: DataFrame, names: DataFrame
) -> DataFrame:
    """Keep the edges that may be reachable from `start_nodes`, collapsing subquery paths."""
    edges = checkpoint(edges)
    outgoing = edges.where("node.relation.query = 0")
    view_edges = outgoing.withColumn("view", _parent_view(col("node.relation")))
    view_edges = _semi_join(
        view_edges, checkpoint(names.select("view").distinct())
    ).drop("view")
    outgoing = checkpoint(
        _semi_join(outgoing, start_nodes.select(NODE)).union(view_edges)
    )

    subquery_inputs = outgoing.where("dependent.relation.query != 0").toDF(
        "origin", NODE
    )
    subquery_paths = compute_distances(
        subquery_inputs, checkpoint(edges.where("node.relation.query != 0").distinct())
    )
    collapsed = outgoing.union(subquery_paths.select("origin", NODE)).where(
        "dependent.relation.query = 0"
    )
    return checkpoint(collapsed.distinct())


def _node(relation: Column, column: Column | None = None) -> Column:
    """Build a graph node for a column, or for the whole relation if `column` is omitted."""
    column = lit(None).cast("string") if column is None else column
    return struct(relation.alias("relation"), column.alias("column"))


def _view_node() -> Column:
    return _node(relation_struct(*[col("view")[field] for field in RELATION_KEY]))


def _parent_view(relation: Column) -> Column:
    return struct(*[relation[field].alias(field) for field in RELATION_KEY])
