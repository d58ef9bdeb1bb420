"""Pipeline that turns raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including any extra
ones. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.encoders import resolve_tokenizer_path
from cograph.llm.mixing import mix_sources, plan_mixture
from cograph.llm.quality_rules import filter_quality
from cograph.llm.queries import MIXTURE_CONFIG, PIECE_MODEL_FILE, read_table
from cograph.llm.sentence_pieces import encode_pieces
from cograph.llm.simhash import drop_near_duplicates
from cograph.llm.substring_dedup import remove_duplicate_substrings
from cograph.plans.scratch import drop_scratch_tables, materialize_large


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id (nulls last) in each near-duplicate group.

    Exact duplicate rows are also reduced to one. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier in the corpus, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Documents with nothing removed, including null and empty ones, pass
    through unchanged. Null ids sort last, and duplicate rows get the same result.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").alias("row")), window=100
    )
    is_unchanged = F.size("removed_spans") == 0
    updated_row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text"))
    )
    remaining_df = deduped_df.filter(is_unchanged | (F.col("kept_text") != ""))
    return remaining_df.select(
        F.inline(F.array(F.when(is_unchanged, F.col("row")).otherwise(updated_row)))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source meets its target. Null counts as its own source.

    Copies keep the original id. A null text has size 0. Duplicate rows are each counted and get the same result.
    """
    return mix_sources(docs, plan_mixture(docs, **MIXTURE_CONFIG), numbered=False)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and return ``doc_id, lang, source, n_tokens, ids``.

    ``ids`` ends with the EOS id, which is the only token for a null or empty text. Duplicate rows are preserved.
    """
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))
    return encoded_df.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_large(stage(spark, docs, sf_dir))
        drop_scratch_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs
