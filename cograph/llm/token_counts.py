"""Token counting with a cache keyed by content digest, so each text is encoded only once per tokenizer."""

import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.batches import sliced_udf
from cograph.llm.columns import digest, valid_utf8_bytes, text_or_empty
from cograph.llm.encoders import broadcast_tokenizer
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize, row_count
from cograph.plans.shapes import empty_dataframe
from cograph.sources.commits import CommitLog

_CACHE_ENTRY_SCHEMA = "tokenizer string, content binary, n_tokens long"
_APPEND_PREFIX = "counts"
_COMPACTED_PREFIX = "all"


class TokenCountCache:
    """An append-only cache of token counts, keyed by tokenizer version and content digest.

    Appends are atomic, so a failed run leaves no partial data visible. After ``most_appends`` appends, all
    entries are compacted into one table and earlier commits are no longer read. Concurrent runs may duplicate
    or lose an entry, which does not affect results.
    """

    def __init__(self, spark: SparkSession, folder: str, most_appends: int = 32):
        self._spark = spark
        self._commits = CommitLog(spark, folder)
        self._most_appends = most_appends

    def entries(self) -> DataFrame:
        """Return all committed entries as ``tokenizer, content, n_tokens``."""
        paths = self._paths()
        return (
            self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(self._spark, _CACHE_ENTRY_SCHEMA)
        )

    def append(self, entries_df: DataFrame) -> None:
        """Append entries atomically, compacting the cache when it reaches ``most_appends``."""
        entries_df = entries_df.select("tokenizer", "content", "n_tokens")
        commit_kind = _APPEND_PREFIX
        if len(self._paths()) >= self._most_appends:
            entries_df = entries_df.union(self.entries())
            commit_kind = _COMPACTED_PREFIX
        with self._commits.writing(commit_kind) as path:
            entries_df.write.parquet(path)

    def _paths(self) -> list[str]:
        paths = []
        for commit in self._commits.newest_first():
            paths.append(commit.path)
            if commit.kind == _COMPACTED_PREFIX:
                break
        return paths


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache: TokenCountCache
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, without special tokens, truncation or padding.

    The tokenizer is a ``tokenizers`` ``.json`` or a ``sentencepiece`` ``.model`` file; its version is a digest
    of the file and the library version. Content is normalised only in ways that preserve its token count: null
    becomes an empty string with 0 tokens, and invalid UTF-8 bytes become U+FFFD. Each distinct uncached text is
    encoded once, in full, and its count is appended to the cache. Rows with null or duplicate ids each keep
    their own count, and other columns are ignored. Empty input gives empty output and leaves the cache unchanged.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    is_current_version = F.col("tokenizer") == tokenizer.value.version
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    keys_df = materialize(
        docs.select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            digest(valid_utf8_bytes()).alias("content"),
        )
    )
    digests_df = keys_df.select("content").distinct()
    hits_df = (
        cache.entries()
        .filter(is_current_version)
        .join(digests_df, "content", "left_semi")
    )
    counts_df = materialize(
        hits_df.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    )
    misses_df = materialize(digests_df.join(counts_df, "content", "left_anti"))
    if row_count(misses_df):
        new_entries_df = materialize(_encode(docs, misses_df, tokenizer))
        cache.append(new_entries_df)
        counts_df = counts_df.union(new_entries_df.drop("tokenizer"))
    return salted_join(keys_df, counts_df, "content").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _encode(docs: DataFrame, misses_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Tokenize the cache misses and return their new cache entries.

    Texts are deduplicated before the shuffle. If there are few misses, cache hits are not shuffled at all.
    """
    texts_df = docs.select(valid_utf8_bytes().alias("bytes")).withColumn(
        "content", digest(F.col("bytes"))
    )
    texts_df = texts_df.dropDuplicates(["content"]).join(
        misses_df, "content", "left_semi"
    )
    n_tokens = sliced_udf(
        lambda texts: pc.list_value_length(tokenizer.value.load().ids(texts)),
        "int",
        F.col("bytes"),
    )
    return texts_df.select(
        F.lit(tokenizer.value.version).alias("tokenizer"),
        "content",
        n_tokens.cast("long").alias("n_tokens"),
    )
