"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.corpus import SCHEMAS
from tests.support import make_df, sample_dir

SYLLABLES = {
    "xa": ["ka", "ti", "mo", "ru", "ne", "sa", "lo", "pi", "da", "wu"],
    "xb": ["sch", "ein", "ung", "ö", "ber", "keit", "zu", "ach", "pf", "ä"],
    "xc": ["ля", "ко", "ст", "ви", "но", "ра", "же", "ду", "мы", "че"],
}
BLANK_TEXTS = [None, "", " \t\n\v\f\r"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "One  two\tthree",
    "one two three\n",
    "É é\u00a0É \u2003 🌙\u2028x\x1cy\x00z",
    "12345 #*$%&|<> ...",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "it's  <|endoftext|>\n\n 'll\n",
    "x" * 70_000,
]
# Names that collide with operators' output or internal columns, plus a few edge-case names.
CONFLICTING_COLUMNS = """
    score Score_2 kept size count label draw seed lot start length ids offset secrets threshold
    n_words lang_pred component_id version words _work _work_repeats a.b
""".split()


def generate_text(seed: int, word_count: int, lang: str = "xa") -> str:
    """Generate text in a synthetic language, with frequent short words and sentence punctuation."""
    rng = random.Random(f"{lang}{seed}")
    syllable_counts = rng.choices([1, 2, 3, 4], k=word_count)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )
    return " ".join(word + rng.choice([""] * 9 + [".", ","]) for word in words)


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    """Apply ``edit_count`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(edit_count):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from tuples of the schema's leading columns."""
    return make_df(spark, records, SCHEMAS["documents"]).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS`` with a placeholder value."""
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_sample_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(f"{sample_dir(scale)}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
