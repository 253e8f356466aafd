"""Test document builders and pure-Python reference implementations of several operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from sparkworks.plans.sizing import small_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id size count hash key label weight kept members copies position line language turns"
    " n_tokens score rank terms part total _0 _piece a.b"
).split()


def documents(spark, rows):
    """Create a DataFrame from ``{doc_id: text}`` or rows. Missing trailing columns are null."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return small_table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("bucket")
    )


def generate_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def replace_random_words(words, rng, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by new words."""
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return words


def split_words(text):
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def get_expected_cluster_ids(shingle_sets):
    """Map each key to the smallest key in its connected component (all pairs, Jaccard >= 0.8)."""
    neighbours = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    cluster_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in cluster_ids:
                cluster_ids[key] = root
                stack += neighbours[key]
    return cluster_ids
