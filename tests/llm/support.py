"""Test corpus builders and reference implementations. All generated text is synthetic."""

import random
import re
from itertools import combinations

import duckdb

from tests.support.data import get_physical_plan
from tickerloom.llm.queries import equivalent_sql

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "size",
    "node",
    "group",
    "hash",
    "words",
    "copies",
    "label",
    "a.b",
)


def generate_words(seed, num_words):
    """Return ``num_words`` random words generated from ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def text_of(*parts):
    return " ".join(word for part in parts for word in part)


def replace_words(words, positions, seed="edit"):
    """Return a copy of ``words`` with random replacements at the given positions."""
    replacements = dict(zip(positions, generate_words(seed, len(positions))))
    return [replacements.get(position, word) for position, word in enumerate(words)]


def create_corpus_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, adding extra columns to expose name collisions."""
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_fields
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def build_shingles(words, width):
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts} if words else set()


def brute_force_components(texts, width, threshold_pct=80):
    """Map each id in ``texts`` to the minimum id in its near-duplicate connected component."""
    shingles = {
        doc_id: build_shingles(split_words(ascii_lower(text)), width)
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    ):
        smaller, larger = sorted((shingles[left], shingles[right]), key=len)
        if component_ids[left] != component_ids[right] and 100 * len(
            smaller
        ) >= threshold_pct * len(larger):
            overlap = len(smaller & larger)
            if 100 * overlap >= threshold_pct * (len(smaller) + len(larger) - overlap):
                min_id, max_id = sorted((component_ids[left], component_ids[right]))
                component_ids = {
                    doc_id: min_id if root == max_id else root
                    for doc_id, root in component_ids.items()
                }
    return component_ids


def run_equivalent_sql(query_name, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        result = conn.sql(equivalent_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
