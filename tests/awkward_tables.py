"""Small input tables covering the edge cases that valid inputs may contain.

All rows are synthetic, and the malformed CSV lines and SQL statements are intentional.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.plans.inputs import SCHEMAS

MEMOS = [
    None,
    "",
    "   ",
    " 50% off\t",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "two\nlines",
    "two\r\nlines\r",
    "\rlone",
    "\n",
    "#remark",
    "﻿marked",
    "𝄞 商会 é",
    "𝄞" * 41,
    "x" * 100,
    "x" * 100 + " ",
    "long " * 5000,
]
VALUE_DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01T00",
    "٢٠٢٤-٠١-٠١",
]


def write_tables(output_dir: Path, *, empty: bool = False) -> str:
    """Write all input tables to `output_dir` as Parquet, with no rows if `empty` is set."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            []
            if empty
            else [
                dict(zip(schema.names, row, strict=True))
                for row in _ROWS_BY_TABLE[name]
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def at(month: int, day: int = 1, microsecond: int = 0) -> datetime:
    return datetime(2024, month, day, 2, 30, 0, microsecond)


def _postings() -> list[tuple]:
    max_amount = Decimal("9999999999999.99")
    # batch_no, posting_id, account_id, branch_code, status, amount, booked_at, updated_at
    versions = [
        # Every updated_at in the first batch is null.
        (-1, 1, 1, "B1", "POSTED", Decimal("1.00"), at(1), None),
        (-1, 2, 1, "B1", "POSTED", None, datetime(1499, 12, 31), None),
        (-1, 3, None, None, None, max_amount, None, None),
        (-1, 9, 2, "B2", "POSTED", Decimal("4.00"), at(7), None),
        # Updates that empty the oldest month and the null month, and set an amount to null.
        (9, 2, 2, "b1", "POSTED", -max_amount, at(2), at(2)),
        (9, 3, -7, "B1 ", "posted ", Decimal("0.00"), at(3, 31), at(3, 31)),
        (9, 9, 2, "B2", "POSTED", None, at(7), at(2)),
        (9, None, 1, "", "", Decimal("5.00"), at(2), at(2)),
        (9, None, 99, "B3", "POSTED", Decimal("6.00"), at(2), at(2)),
        # Late-arriving versions, and versions with a tied or null updated_at.
        (10, 2, 1, "B2", "REVERSED", Decimal("2.00"), at(1), at(1)),
        (10, 4, 3, "B2", "POSTED", max_amount, at(3), at(3, 31)),
        (10, 4, 3, "B2", "POSTED", max_amount, at(4), at(3, 31)),
        (10, 5, 4, "B9", "PENDING", Decimal("-3.50"), at(2, 1, 1), at(3, 31, 1)),
        (10, 1, 1, "B1", "PENDING", Decimal("1.00"), at(1), None),
        (200, 6, 1, "B3", "POSTED", max_amount, at(2), at(4, 4)),
        (200, 7, 1, "B3", "POSTED", max_amount, at(1, 31, 999_999), at(4, 1)),
        (200, 8, 2**62, "B3", "POSTED", None, None, at(3, 31, 999_999)),
        (200, 10, 5, "B1", "POSTED", Decimal("7.00"), at(5), at(3, 31, 1)),
    ]
    for posting_id, batch_no in enumerate([9, 200] * 6, start=100):
        versions.append((batch_no, posting_id, 1, "B1", "VOID", None, at(5), at(3)))
    counts = [None, 0, 32767, 32768, -32768, -32769, 2**31 - 1]
    rows = [
        (
            2**40 - i,
            *version[:6],
            counts[i % 7],
            VALUE_DATES[i % 13],
            MEMOS[i % 22],
            *version[6:],
        )
        for i, version in enumerate(versions)
    ]
    return rows + [rows[7]] * 15 + rows[10:13]


def _account_extracts() -> list[tuple]:
    limit = Decimal("10.00")
    rows = [
        # Changes, reverts to an earlier state, then changes with an intermediate timestamp.
        (1, at(1), "One", "RETAIL", "B1", limit, at(1)),
        (1, at(2), "One", "TRADE", "B1", limit, at(2)),
        (1, at(3, 31), "One", "RETAIL", "B1", limit, at(1)),
        (1, at(4), "Uno", "RETAIL", "B1", limit, at(1, 15)),
        # Missing from one extract, then gains padding and a null without a new update timestamp.
        (2, at(1), "", "PUBLIC", "B2", None, at(1)),
        (2, at(3, 31), None, "PUBLIC ", "B2", None, at(1)),
        (2, at(4), " 商会𝄞 ", None, "B2", Decimal("-99999999999.99"), at(1, 1, 1)),
        (3, at(1), None, None, None, None, None),
        (3, at(2), None, None, None, None, None),
        (4, at(2), "Four", "retail", "", limit, None),
        (4, at(3, 31), "Four " * 9000, "retail", "", limit, at(2, 1, 1)),
        (-(2**63), at(1), "Least", "", None, limit, datetime(1899, 12, 31)),
        (2**63 - 1, at(4), "Greatest", "TRADE", None, limit, at(3, 31)),
    ]
    return rows + [rows[0]] * 7


def _csv_lines() -> list[tuple]:
    header = "budget_id,branch_code,period_start,amount,approved,cost_center,note"
    files = {
        "sound.csv": [
            header,
            '007,B1,2024-02-29,-0.5,TRUE,0012,"a, ""b"" \\"',
            "",
            ",,,,,,",
            '"","","","","","",""',
            '"1"," B ","0001-01-01","9999999999999.99","fAlSe", ,""""',
            "2,B2,,,,,ends in a carriage return\r",
            '3,,,,,,"' + 'x,""' * 20_000 + '"',
            ",,,,,,",
        ],
        "odd name/ä+100%=?.csv": [header, "4,,,,,,𝄞"],
        "001": ["5,,,,,,a header that would be a sound record", "6,,,,,,"],
        "": ["", "7,,,,,,after an empty header"],
        "only_header.csv": ['"a ""b""",,c'],
        "blank_line.csv": [header, "8,,,,,,", " "],
        "broken_header.csv": ['a,"b', "1,2"],
        "types.csv": [
            "whole,long,fraction,day,flag,mixed",
            "-1,1234567890123456789,1.5,2024-01-31,True,1",
            "007,1,2,2024-02-29,FALSE,2024-01-01",
            "not,enough",
        ],
        "unsound.csv": [
            header,
            header,
            '1,,,,,,"open',
            '1,,,,,,in"side',
            '1,,,,,,"after" ',
            "1,,,,,",
            "1,,,,,,,",
            "-1,,,,,,",
            "1234567890123456789,,,,,,",
            "١,,,,,,",
            "1,,2023-02-29,x,x,,",
            "1,,2024-1-1,,,,",
            "1,,,1.234,,,",
            "1,,,.5,,,",
            "1,,,+1,,,",
            "1,,,12345678901234,,,",
            "1,,,, true,,",
            "1,,,,yes,,",
            "1,,,,,,sound",
        ],
    }
    rows = [
        (name, i, text)
        for name, lines in files.items()
        for i, text in enumerate(lines, 1)
    ]
    return rows + [
        ("headless.csv", 3, "9,,,,,,"),
        ("headless.csv", 2_000_000, "10,,,,,,"),
    ]


_FIVE_COLUMN_NAMES = ["ID", "NAME", "NET_AMT", "DUE_DT", "NOTE"]
# schema, name, database, type, column names
_RELATIONS = [
    ("MART", "ORDERS", "DB ", "BASE TABLE", _FIVE_COLUMN_NAMES),
    (
        "Mart  ",
        "Orders",
        "DB ",
        "VIEW",
        ["id ", "Name", "NET_AMT", "DUE_DT", "NOTE", "note"],
    ),
    ("MART", "TMP__ORDERS", "DB ", "SUMMARY TABLE", [*_FIVE_COLUMN_NAMES, "EXTRA"]),
    (
        "MART",
        "TMPXXORDERS",
        None,
        "MATERIALIZED QUERY TABLE",
        [*_FIVE_COLUMN_NAMES, "EXTRA", "MORE"],
    ),
    ("MART", "ORD", "DB ", "ALIAS", ["ID"]),
    ("MART", "BARE", "DB ", "BASE TABLE", []),
    ("MART", "LOWER_KIND", "DB ", "base table", ["ID"]),
    ("RAW", "ORDERS", "DB ", "BASE TABLE", ["ID", "NAME", "DUE_DT", "NET_AMT"]),
    ("BÜRO", "Dépôt ", "Dép", "VIEW", ["𝄞", "￮", "Z", "a"]),
    ("  ", "ORDERS", "DB ", "LOGICAL FILE", ["ID"]),
]


def _catalog_columns() -> list[tuple]:
    rows = [
        (
            database,
            schema,
            name,
            column,
            "DECIMAL ",
            None,
            5 + len(columns),
            2,
            1 + i // 2 * 2,
        )
        for schema, name, database, _, columns in _RELATIONS
        for i, column in enumerate(columns)
    ]
    return rows + [
        ("DB", "MART", "ORDERS", "HIDDEN", "character", 8, None, None, 9),
        (None, "RAW", "ORDERS", "HIDDEN", "CHARACTER", 4, None, None, 9),
        ("DB ", "RAW", "UNLISTED", "ID", "INTEGER", None, None, None, 1),
    ]


def _column_details() -> list[tuple]:
    texts = ["Key ", None, "", "  ", "\t"]
    rows = [
        (schema, name, column, f"{column:10}", "DECIMAL ", 1 + i // 2 * 2, texts[i % 5])
        for schema, name, _, _, columns in _RELATIONS
        for i, column in enumerate(columns)
    ]
    return rows + [("GONE", "GHOST", "ID", None, "INTEGER", 1, "Key")]


def _catalog_views() -> list[tuple]:
    definitions = {
        "NOTHING": None,
        "PLAIN": "create view v.plain as\r\nselect t.id as id from\n\tmart.orders t",
        "plain ": "SELECT * FROM RAW.ORDERS JOIN büro.dépôt ON 1 = 1",
        "HID": "/* it's FROM A.B */ SELECT '-- FROM C.D' FROM/**/V.PLAIN -- JOIN E.F\nJOIN V.GONE",
        "UNCLOSED": "SELECT ' FROM MART.BARE /* JOIN MART.ORD",
        "WORDS": "SELECT valid_from A.B, éfrom C.D FROM E . F JOIN G.H.I",
        "HEADS": "--\nno CREATE VIEWAS\rreCREATEd reVIEW bASe, clASs x\nCREATE VIEW Y AS -- kept",
        "SELF": "SELECT * FROM V.SELF JOIN MART.ORDERS",
        "PING": "SELECT * FROM V.PONG",
        "PONG": "SELECT * FROM V.PING JOIN V.C0",
        "ABOVE": "SELECT * FROM V.PING JOIN V.C8 JOIN V.C1",
        "SHORTCUT": "SELECT * FROM V.C8 JOIN V.C0",
        "C0": "SELECT * FROM V.PLAIN",
        **{f"C{i}": f"SELECT * FROM V.C{i - 1}" for i in range(1, 9)},
    }
    return [("V", name, sql) for name, sql in definitions.items()]


def _model_specs() -> list[tuple]:
    def make_label(short_description):
        return {"short_description": short_description}

    def make_column_doc(name, description, short_description):
        return {
            "name": name,
            "description": description,
            "short_description": short_description,
        }

    column_docs = [
        make_column_doc("id", "first", "Key"),
        None,
        make_column_doc(None, "no name", "x"),
        make_column_doc(" ID ", None, "Other key"),
        make_column_doc("name", "", " "),
        make_column_doc("note", " it's ", "Note"),
        make_column_doc("gone", "d", "Gone"),
    ]
    return [
        (
            1,
            " mart",
            "orders ",
            "table",
            "Text",
            make_label(" Label"),
            True,
            True,
            column_docs,
        ),
        (2, "MART", "Orders", "view", "", make_label("label"), True, None, column_docs),
        (3, "büro", "DÉPÔT", "incremental", " ", make_label(""), True, True, []),
        (4, None, "orders", "view", "Text", make_label(None), None, True, None),
        (5, "mart", "ord", "view", None, None, True, False, column_docs),
        (6, "mart", "bare", "VIEW", "Text", make_label("Bare"), False, True, [None]),
    ]


def _relation_requests() -> list[tuple]:
    names = [
        ("mart ", " orders"),
        ("raw", "orders"),
        ("büro", "dépôt"),
        ("MART", "ORD"),
        ("v", "c3"),
        (None, "orders"),
        (" ", "Orders"),
        ("MART", None),
    ]
    requests = [
        (kind, *name, None, None, None, None)
        for kind in ("describe", "drop", "drop", "create_schema", "drop_schema", "DROP")
        for name in names
    ]
    targets = [
        ("raw", "orders"),
        ("mart", "tmp__orders"),
        (None, "Dépôt"),
        ("mart", None),
    ]
    requests += [
        (kind, *name, *target, None, None)
        for kind in ("rename", "append")
        for name in names
        for target in targets
    ]
    type_changes = [
        ("Id", " bigint"),
        ("note", "date"),
        ("gone", "date"),
        ("id", None),
        (None, "date"),
    ]
    requests += [
        ("retype", *name, None, None, *change)
        for name in names
        for change in type_changes
    ]
    return [(i, *request) for i, request in enumerate(requests)]


_ROWS_BY_TABLE = {
    "postings": _postings(),
    "account_extracts": _account_extracts(),
    "branches": [
        ("B1", "First", "North", date(1999, 1, 1)),
        ("B2", "Second", None, None),
        ("B3", "Third", "North", None),
    ],
    "csv_lines": _csv_lines(),
    "catalog_schemas": [
        ("MART",),
        ("MART  ",),
        ("Mart",),
        ("  ",),
        ("\tRAW",),
        ("BÜRO",),
    ],
    "catalog_tables": [
        (database, s, name, kind) for s, name, database, kind, _ in _RELATIONS
    ],
    "table_details": [
        ("MART", "ORDERS", "OWNER  ", 5, "Label ", "ORDERS    ", "D", at(1)),
        ("Mart  ", "Orders", None, 4, None, None, None, None),
        ("MART", "BARE", None, 0, " ", None, "S", None),
        ("MART", "TMPXXORDERS", None, None, "", None, "D", None),
        ("BÜRO", "Dépôt ", None, 4, "Dépôt", None, None, at(2)),
        ("EMPTY", "GHOST", None, 1, "Ghost", None, None, None),
    ],
    "catalog_columns": _catalog_columns(),
    "column_details": _column_details(),
    "catalog_views": _catalog_views(),
    "report_views": [("MART", "UNDEFINED", None)],
    "report_columns": [("MART", "UNDEFINED", "ID ", 1)],
    "model_specs": _model_specs(),
    "relation_requests": _relation_requests(),
    "nation": [(0, "ALPHA"), (1, "BETA"), (2, "ALPHA")],
    "customer": [(1, 0), (2, 1), (3, None), (4, 9), (5, 2)],
    "orders": [
        (1, 1, 1.5, at(1)),
        (2, 5, 2.25, at(12, 31)),
        (3, 2, None, None),
        (4, 3, 1.0, at(1)),
        (5, None, 1.0, at(1)),
    ],
    "lineitem": [
        (1, 1.5, at(1)),
        (1, 1.5, at(1)),
        (3, None, None),
        (5, 1, at(2)),
        (9, 1, None),
    ],
}
