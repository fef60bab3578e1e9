"""Tests for running vectorized text UDFs in Spark tasks."""

import pyarrow as pa

from sparkmart.llm.text_arrays import make_text_udf
from tests.llm.samples import DOCS_SCHEMA
from tests.support import assert_rows


def test_udf_uses_system_memory_pool_to_release_memory(frame):
    pool_name_udf = make_text_udf(
        lambda texts: pa.array([pa.default_memory_pool().backend_name] * len(texts)),
        "string",
    )
    assert_rows(
        frame(DOCS_SCHEMA, (1, "a text")).select(pool_name_udf("text")), [("system",)]
    )
