"""Synthetic test corpora and naive reference implementations of the operators."""

import random
import re
from itertools import combinations

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "_spare0",
    "text_hash",
    "salt",
    "label",
    "item",
    "begin",
    "sketch",
    "found",
    "a.b",
]


class TextGenerator:
    """Generates reproducible random text from a seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def words(self, count):
        return [
            "".join(
                self.random.choices("abcdefghijklmnopé", k=self.random.randint(3, 11))
            )
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def prose(self, count):
        stop_words = self.random.choices(["the", "of", "and", "to", "in"], k=count)
        return (
            " ".join(
                word if index % 3 else stop_words[index]
                for index, word in enumerate(self.words(count))
            )
            + "."
        )

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index, word in zip(
            self.random.sample(range(len(words)), num_edits), self.words(num_edits)
        ):
            words[index] = word
        return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def with_read_counter(docs_df):
    """Return the documents' `doc_id` and `text` columns, and an accumulator that counts the rows read."""
    rows_read = docs_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        docs_df.select("doc_id", "text").mapInArrow(
            count_rows, "doc_id long, text string"
        ),
        rows_read,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def min_owner_by_component(owners, sets):
    """Return the minimum owner in each set's connected component, linking sets with Jaccard similarity >= 0.8."""
    components = [{index} for index in range(len(sets))]
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    return [min(owners[index] for index in component) for component in components]
