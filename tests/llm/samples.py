"""Synthetic test documents and simple, unoptimized reference implementations of shared steps."""

from itertools import combinations
from random import Random

from tests.support import final_plan

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka to mi ra shu ne lo vi da pe zo gu an el ü ré".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text in eight-word sentences."""
    tokens = words(seed, n_words)
    return " ".join(
        f"{' '.join(tokens[i : i + 8]).capitalize()}." for i in range(0, n_words, 8)
    )


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if i in positions else token for i, token in enumerate(text.split(" "))
    )


# Nulls, blanks, a duplicate row, an ID with two texts, a duplicate text, long and non-ASCII texts.
EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id here"),
    (-5, ""),
    (-4, " \t\r\n\x0b\n"),
    (-3, "a repeated row"),
    (-3, "a repeated row"),
    (-2, "one id"),
    (-2, "two texts"),
    (-1, "Größe 𝒳 ünï 漢字\x00 İK !"),
    (2**62, "two texts"),
    (2**62 + 1, generate_text(-1, 12_000)),
    (2**62 + 2, "x" * 70_000),
]


def with_clashing_columns(df, *extra_names: str):
    """Add columns whose names collide with operators' internal columns, all set to 'kept'."""
    default_names = [
        "doc",
        "row",
        "node",
        "key",
        "size",
        "Score",
        "kept",
        "lines",
        "fields",
        "a.b",
    ]
    return df.selectExpr(
        "*", *[f"'kept' AS `{name}`" for name in [*default_names, *extra_names]]
    )


def find_cluster_representatives(items, are_similar) -> dict:
    """Map each item to the smallest item in its connected component of the similarity graph."""
    parent = {item: item for item in items}

    def find_root(item):
        while parent[item] != item:
            item = parent[item]
        return item

    for left, right in combinations(parent, 2):
        if find_root(left) != find_root(right) and are_similar(left, right):
            low, high = sorted([find_root(left), find_root(right)])
            parent[high] = low
    return {item: find_root(item) for item in parent}


def runs_python(df) -> bool:
    """Return whether the DataFrame's final plan runs Python on the executors."""
    return any(name in final_plan(df) for name in ("Python", "Arrow", "Pandas"))
