"""Synthetic text and documents for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an ing ed st ly wh ou".split(),
    "bb": "sch ein ung ach keit pf tz ü lich ge".split(),
    "cc": "ра ко ли ну ст во же ми ды па".split(),
}

# Names of the operators' temporary columns, in lower and upper case, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"tag _tag __TAG _key _digest _part _before count size copies _copies _own_id _lost_id _items _found".split(),
    *"_uses _origin _receiver _url _judgement _schema _parsed label score row first spans host a.b".split(),
    *"_lot _metadata _own_block _own_tag _mask _is_lost _is_drawn _name _epochs".split(),
    "with space",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words in one synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
