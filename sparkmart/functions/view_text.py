"""Regular expressions for extracting identifiers from stored view definitions.

The definitions come from another database and may not be valid Spark SQL, so they are scanned with
regular expressions on the executors instead of being passed to Spark's analyzer one at a time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from sparkmart.functions.text import remove_first

WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
WORD = rf"{WORD_CHARACTER}++"
SPACE = r"\p{IsWhite_Space}"

_BLOCK_COMMENT = r"/\*(?s:.*?)\*/"
_LINE_COMMENT = r"--[^\r\n]*+"
_COMMENT = f"{_BLOCK_COMMENT}|{_LINE_COMMENT}"
_LITERAL = r"'[^']*+'"
_NAME_PART = r'(?:[\p{L}\p{Nd}_$#@]++|(?:"[^"]*+")++)'
# Matches from the start of a line through its last AS. Atomic groups limit backtracking on long
# lines.
_CREATE_VIEW_HEAD = r"(?<![^\r\n])(?i)(?>[^\r\n]*?CREATE)(?>[^\r\n]+?VIEW)[^\r\n]+AS"


def keyword_pattern(keywords: str) -> str:
    """Build a case-insensitive, whole-word pattern for any of the `|`-separated keywords."""
    return rf"(?<!{WORD_CHARACTER})(?i:{keywords})(?!{WORD_CHARACTER})"


READ_CLAUSE = rf"{keyword_pattern('FROM|JOIN')}{SPACE}++({WORD}\.{WORD})"


def view_body(definition: Column | str) -> Column:
    """Strip the first comment and the CREATE VIEW ... AS header from a definition."""
    # If the first /* is unclosed, so are all later ones, and retrying from each would be quadratic.
    block_first_pattern = rf"\A(?>(?s:.*?)(?=/\*|--)){_BLOCK_COMMENT}"
    stripped = when(
        rlike(definition, lit(block_first_pattern)),
        remove_first(definition, _BLOCK_COMMENT),
    ).otherwise(remove_first(definition, _LINE_COMMENT))
    return remove_first(stripped, _CREATE_VIEW_HEAD)


def after_view_name(definition: Column | str) -> Column:
    """Return the DDL that follows `CREATE VIEW name`: the optional column list, AS and the query.

    Unlike `view_body`, this never strips part of the query. Returns null if the definition has no
    query or its header can't be parsed.
    """
    separator = f"(?>{SPACE}|{_COMMENT})"
    view_name = rf"{_NAME_PART}(?:\.{_NAME_PART})*+"
    create_prefix = rf"\A{separator}*+{keyword_pattern('CREATE')}"
    column_list = rf"\((?:{separator}|{_NAME_PART}|,)*+\){separator}*+"
    header = (
        rf"(?i){create_prefix}(?:{separator}++OR{separator}++REPLACE)?{separator}++VIEW{separator}++{view_name}{separator}*+"
        rf"({column_list})?{keyword_pattern('AS')}{SPACE}*+"
    )
    query = regexp_replace(definition, header, "")
    ddl_suffix = concat(regexp_extract(definition, header, 1), lit("AS "), query)
    return when(~query.rlike(rf"{create_prefix}|\A{separator}*+\z"), ddl_suffix)


def tokenize_sql(definition: Column | str) -> Column:
    """Split a definition into uppercase tokens: qualified names, string literals and symbols.

    Skips comments and the keywords DISTINCT [FROM], ALL and RECURSIVE.
    """
    quantifier = keyword_pattern(f"DISTINCT{SPACE}++FROM|DISTINCT|ALL|RECURSIVE")
    skip_pattern = rf"/\*(?s:.*?)(?:\*/|\z)|{_LINE_COMMENT}|{quantifier}"
    token_pattern = (
        rf"(?:{_LITERAL})++|{_NAME_PART}(?:\.(?:{_NAME_PART}|\*))*+|[^{SPACE}]"
    )
    tokens = regexp_extract_all(
        upper(definition), lit(f"{skip_pattern}|({token_pattern})")
    )
    return array_remove(tokens, "")


def name_parts(token: Column) -> Column:
    """Split an identifier or `*` token into unquoted parts. Returns null for other tokens."""

    def unquote(part: Column) -> Column:
        return trim(regexp_replace(part, r'\A"|"\z|"(")', "$1"))

    parts = transform(regexp_extract_all(token, lit(rf"{_NAME_PART}|\*"), 0), unquote)
    is_name = token.rlike(rf"\A(?:{_NAME_PART}|\*)")
    return when(is_name & token.contains('"'), parts).when(is_name, split(token, r"\."))


def code_only(definition: Column | str) -> Column:
    """Replace each comment and string literal in a definition with a space."""
    # Break up each /* after the last */ first, as each would trigger a failed scan to the end.
    tail = substring_index(definition, "*/", -1)
    head = left(definition, length(definition) - length(tail))
    text = concat(head, replace(tail, lit("/*"), lit("/ *")))
    return regexp_replace(text, f"{_COMMENT}|{_LITERAL}", " ")


def relations_read(definition: Column | str) -> Column:
    """Extract each SCHEMA.NAME after FROM or JOIN verbatim, ignoring comments and literals."""
    return regexp_extract_all(code_only(definition), lit(READ_CLAUSE))
