"""Tests for persisting relation and column documentation in the catalog."""

import pytest

from sparkmart.errors import ColumnMismatchError, RelationNotFoundError
from sparkmart.operators.definitions import Layout
from sparkmart.operators.docs import Docs, persist_docs, read_docs
from sparkmart.operators.tables import build_table
from sparkmart.operators.views import build_view
from tests.support import assert_rows, interrupted

QUERY = "SELECT 1 AS Id, 'a' AS url"


@pytest.fixture(params=["table", "partitioned", "view"])
def build(request, spark, schema):
    """Create the relation `r` and return a function that rebuilds it."""

    def rebuild():
        if request.param == "view":
            return build_view(spark, f"{schema}.r", QUERY)
        layout = (
            Layout(partition_by=["url"]) if request.param == "partitioned" else None
        )
        return build_table(
            spark.sql(QUERY), f"{schema}.r", layout, types={"url": "varchar(5)"}
        )

    rebuild()
    return rebuild


def slots(spark, schema):
    return {
        (r.slot, r.column_name): r.value
        for r in read_docs(spark, [f"{schema}.r"]).collect()
    }


def test_arbitrary_text_round_trips_and_survives_rebuild(spark, schema, build):
    # Synthetic text that exercises quoting, variable substitution and Spark's credential redaction.
    text = 'It\'s "100%25" \\n; ${spark.app.name} -- Größe 𝄞\n'
    text += " secretoken URL, password, access.key "
    column_docs = Docs(text, text + "!")
    persist_docs(
        spark,
        f"{schema}.R",
        Docs(text, text + "!", {"ID": column_docs, "url": column_docs}),
    )
    expected = {("comment", None): text, ("label", None): text + "!"}
    for column in ("Id", "url"):
        expected["column_comment", column] = text
        expected["column_heading", column] = expected["column_text", column] = (
            text + "!"
        )
    assert slots(spark, schema) == expected

    assert_rows(build(), [(1, "a")])
    assert slots(spark, schema) == expected


def test_none_preserves_docs_and_empty_string_clears_only_column_docs(
    spark, schema, build
):
    persist_docs(
        spark, f"{schema}.r", Docs("Text", "Label", {"url": Docs("Link", "L")})
    )
    persist_docs(spark, f"{schema}.r", Docs("", None, {"url": Docs(None, "")}))
    assert slots(spark, schema) == {
        ("comment", None): "Text",
        ("label", None): "Label",
        ("column_comment", "url"): "Link",
    }


def test_relation_and_column_docs_can_be_disabled_and_rerun_is_noop(
    spark, schema, build
):
    docs = Docs("Text", columns={"id": Docs("Key")})
    persist_docs(spark, f"{schema}.r", docs, for_relation=False, for_columns=False)
    assert slots(spark, schema) == {}
    persist_docs(spark, f"{schema}.r", docs, for_relation=False)
    with interrupted(spark, 0):
        persist_docs(spark, f"{schema}.r", docs, for_relation=False)
    assert slots(spark, schema) == {("column_comment", "Id"): "Key"}


def test_rejects_unknown_columns_and_relations(spark, schema):
    build_view(spark, f"{schema}.r", QUERY)
    with pytest.raises(ColumnMismatchError):
        persist_docs(spark, f"{schema}.r", Docs("Text", columns={"gone": Docs("Text")}))
    with pytest.raises(RelationNotFoundError):
        persist_docs(spark, f"{schema}.gone", Docs("Text"))
    assert slots(spark, schema) == {}
