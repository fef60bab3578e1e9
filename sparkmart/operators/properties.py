"""Helpers for the table properties that store documentation and load progress."""

import logging
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from sparkmart.functions.names import TABLE
from sparkmart.functions.quoting import format_properties, quote_relation

log = logging.getLogger(__name__)

# Spark treats any property containing one of these words as a credential and redacts it, which
# would lose even a harmless label such as "Home page URL".
_NEEDS_ESCAPE = re.compile(
    r"%|(?=url|secret|password|token|access\.?key).", re.I | re.ASCII
)
_REDACTED_VALUE = "*********(redacted)"
# Properties managed by the metastore.
_METASTORE_PROPERTIES = ("transient_lastDdlTime",)


def escape_property_text(text: str) -> str:
    """Escape a property name or value so that Spark won't redact it."""
    return _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", text)


def unescaped(stored: str) -> str:
    """Decode text that was escaped by `escape_property_text`."""
    return unquote(stored)


def set_properties(
    spark: SparkSession, relation: str, properties: Mapping[str, str], kind: str = TABLE
) -> None:
    """Add or update properties of a table or view in a single statement."""
    if properties:
        spark.sql(
            f"ALTER {kind} {quote_relation(relation)} SET TBLPROPERTIES ({format_properties(properties)})"
        )


def without_load_metadata(properties: Mapping[str, str]) -> dict[str, str]:
    """Return the properties without the `sparkmart.*` load metadata."""
    return {
        key: value
        for key, value in properties.items()
        if not key.startswith("sparkmart.")
    }


def get_copyable_properties(
    relation: str, properties: Mapping[str, str]
) -> dict[str, str]:
    """Return the properties to copy on a rebuild, excluding redacted and metastore-managed ones."""
    redacted_keys = [
        key for key, value in properties.items() if value == _REDACTED_VALUE
    ]
    if redacted_keys:
        log.warning(
            "Spark masks %s of %s; a rebuild will not keep them",
            redacted_keys,
            relation,
        )
    excluded_keys = {*redacted_keys, *_METASTORE_PROPERTIES}
    return {key: value for key, value in properties.items() if key not in excluded_keys}
