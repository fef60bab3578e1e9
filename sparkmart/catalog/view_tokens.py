"""Parse view definitions into one row per identifier, with its position and syntactic context.

Definitions are tokenized once. Running counts over each definition's tokens then give every token's
parenthesis depth, query, clause and list item, with no limit on nesting or length.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lag,
    last,
    lead,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sparkmart.catalog.lineage import relation_node
from sparkmart.functions.view_text import name_parts, tokenize_sql
from sparkmart.session import shuffle_partitions

OUTERMOST_SCOPE = -1
_SET_OPERATORS = ["UNION", "EXCEPT", "INTERSECT"]
_NAMING_CLAUSES = ["CREATE", "WITH"]
_QUERY_CLAUSES = ["SELECT", "FROM", "WHERE", "GROUP", "HAVING", "ORDER"]
_CLAUSES = _NAMING_CLAUSES + _QUERY_CLAUSES + _SET_OPERATORS
# An identifier after one of these keywords is an operand, even at the end of a select item.
_OPERATOR_KEYWORDS = ["SELECT", "AND", "OR", "NOT", "LIKE", "CONCAT", "ESCAPE"]
# Column lineage is not traced through these constructs.
_UNSUPPORTED_KEYWORDS = [
    "NATURAL",
    "LATERAL",
    "UNNEST",
    "TABLE",
    "VALUES",
    "PIVOT",
    "UNPIVOT",
]


def parse_view_names(views: DataFrame) -> DataFrame:
    """Return one row per identifier, star and subquery in each view definition.

    `text` identifies the definition of a `view`, and `place` is the token index. `scope` is the
    index of the parenthesis that opens the token's query, or `OUTERMOST_SCOPE`; `block` is the index
    of the SELECT, or of the subquery used in its place. `item` numbers the scope's list entries.
    `parts` is the identifier split on dots, and `inner` is a subquery's scope. `role` is one of:

    - source: a relation being read, with its `alias` if it has one;
    - mention or star: a column reference, and subquery: a subquery inside an expression;
    - alias: the name of a select item, flagged `ends_item` like the last token of any item;
    - title, declared and body: the name, column names and query of a view or CTE.

    `is_doubtful` flags all rows of a definition that contains syntax which can't be traced.
    """
    tokens = _with_clauses(_with_scopes(_tokenize_views(views)))
    scope_window = _token_window("scope")
    token = col("token")
    prev_token = col("before.token")
    is_name = col("parts").isNotNull() & ~token.endswith("*")
    is_subquery = col("is_edge")
    clause = coalesce("clause", lit("CREATE"))
    in_naming_clause = clause.isin(_NAMING_CLAUSES)
    in_select = (clause == "SELECT") & col("is_top")

    is_cte_body = is_subquery & (clause == "WITH") & (prev_token == "AS")
    is_branch = (
        is_subquery & ~is_cte_body & (in_naming_clause | clause.isin(_SET_OPERATORS))
    )
    starts_from_item = (prev_token == "JOIN") | (
        col("before.is_top") & prev_token.isin("FROM", ",")
    )
    is_source = is_branch | (
        (clause == "FROM") & starts_from_item & (is_name | is_subquery)
    )
    opens_block = is_branch | (col("is_top") & (token == "SELECT"))
    explicit_alias = when(
        lead("token").over(scope_window) == "AS", lead("parts", 2).over(scope_window)
    )
    annotated = tokens.withColumns(
        {
            "is_source": is_source,
            "block": F.max(when(opens_block, col("place"))).over(scope_window),
            "ends_item": ~lead("item").over(scope_window).eqNullSafe(col("item")),
            "alias": get(coalesce(explicit_alias, lead("parts").over(scope_window)), 0),
        }
    )

    follows_value = col("previous").rlike(r"""[\p{L}\p{Nd}_)'"]\z""")
    is_alias = (
        in_select
        & col("ends_item")
        & follows_value
        & ~prev_token.isin(_OPERATOR_KEYWORDS)
    )
    follows_source = lag("is_source", 1, False).over(scope_window)
    is_call = col("next").eqNullSafe("(")
    role = (
        when(col("is_source"), "source")
        .when(is_cte_body, "body")
        .when(is_subquery, "subquery")
        .when(in_select & col("ends_item") & token.endswith("*"), "star")
        .when(~is_name | token.isin("AS", *_CLAUSES), None)
        .when(in_naming_clause, when(col("is_top"), "title").otherwise("declared"))
        .when(is_alias, "alias")
        .when(~is_call & ~follows_source & (prev_token != "AS"), "mention")
    )
    is_source_alias = follows_source | (
        lag("is_source", 2, False).over(scope_window) & (prev_token == "AS")
    )
    is_keyword = token.isin("ON", "USING", "JOIN", *_CLAUSES)
    renames_columns = is_source_alias & is_call & is_name & ~is_keyword
    is_unsupported = (
        token.isin(_UNSUPPORTED_KEYWORDS) | renames_columns | col("is_unbalanced")
    )
    has_unsupported_syntax = (
        count_if(is_unsupported).over(Window.partitionBy("text")) > 0
    )
    context_columns = [
        "view",
        "text",
        "place",
        "scope",
        "block",
        "item",
        "clause",
        "ends_item",
    ]
    return annotated.select(
        *context_columns,
        "parts",
        "alias",
        when(is_subquery, col("bracket")).alias("inner"),
        role.alias("role"),
        (col("ends_item") & col("previous").isin("SELECT", ",")).alias("is_whole_item"),
        has_unsupported_syntax.alias("is_doubtful"),
    ).where("role IS NOT NULL OR clause = 'SELECT' AND ends_item")


def _token_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy("text", *partition_columns).orderBy("place")


def _tokenize_views(views: DataFrame) -> DataFrame:
    """Tokenize definitions, repartitioning by `text` first so that no window shuffles tokens."""
    definition_id = xxhash64(relation_node(), "view_definition").alias("text")
    definitions = views.select(
        relation_node().alias("view"), definition_id, "view_definition"
    )
    definitions = definitions.repartition(
        shuffle_partitions(views.sparkSession), "text"
    )
    tokens = posexplode(tokenize_sql("view_definition")).alias("place", "token")
    return definitions.dropDuplicates(["text"]).select("view", "text", tokens)


def _with_scopes(tokens: DataFrame) -> DataFrame:
    """Add each token's `scope`. A subquery's closing parenthesis represents it in the outer scope."""
    token = col("token")
    token_index = col("place")
    opens = (token == "(").cast("int")
    closes = (token == ")").cast("int")
    with_depth = tokens.withColumns(
        {
            "depth": F.sum(opens - closes).over(_token_window()) + closes,
            "previous": lag(token).over(_token_window()),
            "next": lead(token).over(_token_window()),
        }
    )
    paren_index = F.max(
        when(token == "(", token_index).otherwise(OUTERMOST_SCOPE)
    ).over(_token_window("depth"))
    contains_select = bool_or(token == "SELECT").over(
        Window.partitionBy("text", "bracket")
    )
    is_query = col("is_query")
    is_parenthesis = token.isin("(", ")")
    n_unclosed = col("depth") - closes
    annotated = (
        with_depth.withColumn("bracket", paren_index)
        .withColumn("is_query", (col("bracket") == OUTERMOST_SCOPE) | contains_select)
        .withColumns(
            {"is_edge": is_query & is_parenthesis, "is_top": is_query & ~is_parenthesis}
        )
        .withColumn(
            "is_unbalanced",
            (n_unclosed < 0) | (col("next").isNull() & (n_unclosed > 0)),
        )
    )
    boundary = col("is_edge").cast("int")
    with_level = annotated.withColumns(
        {
            "level": F.sum(boundary * (opens - closes)).over(_token_window())
            - boundary * opens,
            "entered": lag(
                when(boundary * opens == 1, token_index), 1, OUTERMOST_SCOPE
            ).over(_token_window()),
        }
    )
    with_scope = with_level.withColumn(
        "scope", F.max("entered").over(_token_window("level"))
    )
    return with_scope.where(boundary * opens == 0)


def _with_clauses(tokens: DataFrame) -> DataFrame:
    """Add each token's parts, clause, item and previous token (`before`), skipping any `(`."""
    token = col("token")
    scope_window = _token_window("scope")
    opens_clause = col("is_top") & token.isin(_CLAUSES)
    preceding_window = scope_window.rowsBetween(Window.unboundedPreceding, -1)
    return tokens.withColumns(
        {
            "parts": name_parts(token),
            "clause": last(when(opens_clause, token), True).over(scope_window),
            "item": count_if(opens_clause | (col("is_top") & (token == ","))).over(
                scope_window
            ),
            "before": last(when(token != "(", struct(token, "is_top")), True).over(
                preceding_window
            ),
        }
    )
