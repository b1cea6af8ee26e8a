"""Small test corpora. All text is synthetic."""

import random

from reelspark.sources.tables import create_literal_table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two WORDS",
    "\x00",
    "É é\xa0ß İ Σ",
    "😀 " * 60,
]


def generate_text(n_words: int, seed) -> str:
    rng = random.Random(f"prose {seed}")
    syllables = "ka lo mi ren tus va bel shi dor an ex pu wy qua zo fé ng ö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, seed, n_edits: int = 1) -> str:
    """Append a random letter to ``n_edits`` randomly chosen words."""
    rng = random.Random(f"edits {seed}")
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] += rng.choice("abcdefgh")
    return " ".join(words)


def create_docs_df(spark, docs: dict):
    return create_literal_table(spark, docs.items(), DOCS_SCHEMA)


def assign_doc_ids(*texts) -> dict:
    """Key the texts by unique IDs that are unordered and may be negative."""
    ids = random.Random(0).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return dict(zip(ids, texts))


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with the operators' output or intermediate columns."""
    intermediate_cols = (
        "row node key keys root start end first words count hit slots spans host"
    )
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in {*intermediate_cols.split(), *names})
    )
