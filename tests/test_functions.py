"""Test column expressions against hand-computed values and the Python standard library."""

import csv
import io
import re
from itertools import product

from pyspark.sql.functions import col

from sparkmart.functions.csv_fields import split_fields
from sparkmart.functions.declared_types import type_change_risk, parse_capacity
from sparkmart.functions.view_text import (
    after_view_name,
    code_only,
    relations_read,
    view_body,
)


def apply_to_texts(frame, column_fn, texts):
    df = frame("text string", *zip(texts)).select("text", column_fn(col("text")))
    return dict(df.collect())


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(frame):
    def parse_strict(line):
        fields = next(csv.reader(io.StringIO(line)))
        field_patterns = [
            re.escape('"' + field.replace('"', '""') + '"')
            + ("" if set(field) & set('",') else f"|{re.escape(field)}")
            for field in fields
        ]
        is_valid = re.fullmatch(
            ",".join(f"(?:{pattern})" for pattern in field_patterns), line
        )
        return fields if is_valid else None

    lines = ["".join(chars) for n in range(1, 8) for chars in product('\\",', repeat=n)]
    assert apply_to_texts(frame, split_fields, lines) == {
        line: parse_strict(line) for line in lines
    }


def test_view_body_strips_only_first_comment_and_first_header(frame):
    expected = {
        "/* a\n */CREATE VIEW v AS\nSELECT 1 /* b */": "\nSELECT 1 /* b */",
        "SELECT '--' AS dashes\r\nFROM t -- kept": "SELECT '\r\nFROM t -- kept",
        "x\ncreate view v as select last from t": "x\nt from t",
        "/* unclosed CREATE VIEWAS": "/* unclosed CREATE VIEWAS",
        "CREATE VIEW v\nAS SELECT 1": "CREATE VIEW v\nAS SELECT 1",
        None: None,
    }
    assert apply_to_texts(frame, view_body, expected) == expected


def test_after_view_name_preserves_full_query(frame):
    query = "select last as l from t -- CREATE VIEW x AS"
    headers = [
        "",
        "create view v as ",
        "-- note\n/* a */ CREATE OR REPLACE VIEW É.V/**/AS\r\n\t",
    ]
    results = apply_to_texts(
        frame, after_view_name, [header + query for header in headers]
    )
    assert set(results.values()) == {f"AS {query}"}


def test_parses_million_character_definition_in_full(frame):
    definition = (
        "/*" + "x\n" * 250_000 + "*/ SELECT " + "'a', " * 100_000 + "1 FROM S.T"
    )
    assert apply_to_texts(frame, relations_read, [definition]) == {definition: ["S.T"]}
    assert apply_to_texts(frame, view_body, [definition]) == {
        definition: definition[500_004:]
    }


def test_classifies_type_change_risk(frame):
    expected = [
        ("integer", "BIGINT", "none"),
        ("INTEGER", "decimal(10, 0)", "none"),
        ("INTEGER", "DECIMAL(9)", "narrows"),
        ("NUMERIC(18)", "BIGINT", "none"),
        ("NUMERIC(19)", "BIGINT", "narrows"),
        ("DECIMAL(9,2)", "BIGINT", "narrows"),
        ("CHARACTER(8)", " varchar (8)", "none"),
        ("VARCHAR", "VARCHAR(4000)", "narrows"),
        ("DATE", "date", "none"),
        ("DATE", "VARCHAR(10)", "converts"),
    ]
    changes_df = frame("a string, b string, risk string", *expected)
    capacities_df = changes_df.withColumns(
        {"old": parse_capacity("a"), "new": parse_capacity("b")}
    )
    assert (
        capacities_df.select("a", "b", type_change_risk("old", "new")).collect()
        == expected
    )


def test_detects_comments_in_all_short_strings(frame):
    texts = ["".join(chars) for n in range(7) for chars in product("/*-'\n", repeat=n)]
    comment_pattern = r"/\*(?s:.*?)\*/|--.*"
    expected_bodies = {
        text: re.sub(comment_pattern, "", text, count=1) for text in texts
    }
    assert apply_to_texts(frame, view_body, texts) == expected_bodies
    for text, code in apply_to_texts(frame, code_only, texts).items():
        assert code.replace(" ", "") == re.sub(f"{comment_pattern}|'[^']*'", "", text)


def test_parses_long_text_with_unclosed_comments_in_full(frame):
    # Synthetic, deliberately malformed input. Scanning from each /* to the end is quadratic
    # and would take many minutes.
    text = "/* x " * 200_000 + "FROM A.B"
    assert apply_to_texts(frame, view_body, [text]) == {text: text}
    assert apply_to_texts(frame, relations_read, [text]) == {text: ["A.B"]}
