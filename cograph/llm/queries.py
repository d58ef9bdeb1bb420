"""Predefined queries over a directory of corpus tables, with equivalent DuckDB SQL for the parts SQL can express."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.columns import text_bytes
from cograph.llm.encoders import resolve_tokenizer_path
from cograph.llm.language_id import identify_languages, train_text_model
from cograph.llm.lexical_search import search_documents
from cograph.llm.minhash import cluster_similar_documents
from cograph.llm.mixing import assign_copies, plan_mixture
from cograph.llm.quality_classifier import train_quality_model, with_statistics
from cograph.llm.quality_rules import evaluate_quality
from cograph.llm.sentence_pieces import encode_and_decode
from cograph.llm.shingle_sketch import ShingleSketcher
from cograph.llm.simhash import find_near_duplicates
from cograph.llm.substring_dedup import remove_duplicate_substrings
from cograph.llm.token_counts import TokenCountCache, count_tokens
from cograph.llm.token_shards import write_token_shards
from cograph.llm.vector_search import quantize, top_inner_products
from cograph.plans.scratch import materialize, new_scratch_path

SCHEMAS = {
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<double>",
    "labels": "doc_id long, quality long",
    "pages": "page_id long, url string, html string",
}

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Source weights cycle through 3, 1, 2 in name order. The budget is 150% of the corpus, with upsampling capped at 2x.
MIXTURE_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache, and flag those over 512 tokens."""
    cache = TokenCountCache(spark, new_scratch_path(spark, "token-counts"))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        cache,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT n, unnest(range(1, len(words) - 3)) AS first,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS five
    FROM split
), twins AS (
    SELECT n, first FROM windows QUALIFY count(*) OVER (PARTITION BY n, five) > 1
), repeats AS (
    SELECT n, count(DISTINCT first + step) AS covered FROM twins, range(5) AS steps(step) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (n)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rule and its language and source thresholds."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failure_reasons = F.array_join("failed_measures", ",").alias("failed_measures")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failure_reasons
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents, which get out-of-fold predictions, so the result can be used to
    audit their ``lang`` labels. Documents have no declared language, and their source is used as the host.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_text_model(docs, folds=3)
    escaped_html = F.expr("replace(replace(text, '&', '&amp;'), '<', '&lt;') AS html")
    docs_as_pages = docs.select(
        "doc_id", F.col("source").alias("url"), escaped_html, model.fold().alias("fold")
    )
    all_pages = read_table(spark, data_dir, "pages").unionByName(
        docs_as_pages, allowMissingColumns=True
    )
    predictions = identify_languages(
        all_pages.withColumn("page_id", F.struct("doc_id", "page_id")),
        model,
        left_out=F.col("fold"),
    )
    return predictions.select("page_id.*", *predictions.columns[1:])


MIXTURE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    assigned = assign_copies(docs, plan_mixture(docs, **MIXTURE_CONFIG))
    return assigned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q JOIN vectors v ON q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return the amount removed per document and a digest of what remains."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), output_dir, end_id=0
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) AS ids_crc32"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and return digests of the token ids and the decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL_FILE),
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at a maximum Hamming distance of 4."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using a model trained on an 80% split of the labels."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")
    stats_df = materialize(
        with_statistics(read_table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    model = train_quality_model(
        stats_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(stats_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), folded AS (
    SELECT row_number() OVER () AS n, is_item, id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM texts
), counts AS MATERIALIZED (
    SELECT n, is_item, id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY n))::BIGINT AS length
    FROM (
        SELECT n, is_item, id, unnest(regexp_extract_all(body, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM folded
    ) GROUP BY n, is_item, id, term
), corpus AS (
    SELECT count(DISTINCT n) AS size, sum(tf)::BIGINT AS total FROM counts WHERE NOT is_item
), postings AS (
    SELECT n, id, term, floor(1000 * ln((2 * size + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * size // total))) AS gain
    FROM counts, corpus WHERE NOT is_item
), scores AS (
    SELECT item.n, item.id AS item_id, doc.id AS doc_id, sum(item.tf * gain)::BIGINT AS score
    FROM counts item JOIN postings doc USING (term) WHERE is_item GROUP BY item.n, item.id, doc.n, doc.id
)
SELECT item_id, (row_number() OVER (PARTITION BY n ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexical matches for each benchmark item as candidates for contamination checks."""
    return search_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k=10,
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and its cluster at a Jaccard similarity threshold of 80%."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), ShingleSketcher(words=4), percent=80
    )
