"""Language identification for web pages, combining the text, the declared language and the host.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigrams. The reliability of the declared language is estimated from the
pages themselves, since templates often declare English regardless of content. The prior is the language
distribution of the host's other pages, smoothed towards its domain's other hosts, its suffix's other domains,
and finally the suffix's country and the whole crawl. The text dominates for long pages; short or empty pages
rely on the other signals.
"""

import html
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.batches import to_list_array, sliced_udf
from cograph.llm.columns import let, text_bytes
from cograph.llm.sharing import broadcast_model
from cograph.plans.salting import salted_join
from cograph.plans.scratch import materialize

UNDETERMINED = "und"

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_POOLED_WEIGHT = 0.01
_DECLARED_LANG_RELIABILITY = 0.9
_COUNTRY_SUFFIX_RELIABILITY = 0.7

# Markup to strip before scoring the text. Unclosed comments, scripts and styles extend to the end of the page,
# boilerplate elements match only if closed, and a "<" opens a tag only where a browser would parse one.
_COMMENT_OR_CODE_PATTERN = (
    r"<!--.*?(?:-->|\z)|<(?<code>script|style)(?=[\s>]).*?(?:</\k<code>\s*>|\z)"
)
_BOILERPLATE_PATTERN = r"<(?<part>nav|footer|aside)(?=[\s>])(?:[^<]++|<(?!/?\k<part>[\s>]))*+</\k<part>\s*>"
_MARKUP_PATTERN = (
    rf"(?is){_COMMENT_OR_CODE_PATTERN}|{_BOILERPLATE_PATTERN}|<[a-z/!?][^<>]*>"
)
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#@]*@)?+([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Maps every non-letter ASCII byte to a space.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigram buckets for each of ``languages``.

    The first table is trained on all texts. It is followed by one table per fold, trained with that fold held out.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def fold(self) -> Column:
        """Return the 1-based training fold of a document's ``text``, or 0 if the model has no folds."""
        return _assign_fold(len(self.log_probabilities) - 1)

    def likelihoods(self, texts: pa.Array, left_out: pa.Array) -> pa.ListArray:
        """Return each text's likelihood under each language, normalized to sum to 1."""
        scores = np.zeros((len(texts), len(self.languages)))
        for row, (text, fold) in enumerate(
            zip(texts.to_pylist(), left_out.to_pylist())
        ):
            buckets, counts = np.unique(_trigram_buckets(text), return_counts=True)
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
            scores[row] = self.log_probabilities[fold][:, buckets] @ counts / 3
        probs = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        return to_list_array(
            probs.ravel(), len(self.languages) * np.arange(len(texts) + 1)
        )


def train_text_model(
    docs: DataFrame, max_languages: int = 256, folds: int = 0
) -> TextModel:
    """Train a trigram model on the full text of every row with a non-null ``lang``, including duplicate rows.

    With ``folds``, the model can also score each training text out of fold, with it and its duplicates held out.
    The model takes 256 KB per language and table. More than ``max_languages`` languages raise a ``ValueError``.
    If there is no labelled text, the model's only language is ``und``.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        _assign_fold(folds).alias("fold"), "lang", text_bytes().alias("bytes")
    )
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "fold long, lang string, bucket long, count long"
    )
    totals = materialize(
        partial_counts.groupBy("fold", "lang", "bucket").agg(
            F.sum("count").alias("count")
        )
    )
    languages = sorted(
        row.lang for row in totals.select("lang").distinct().take(max_languages + 1)
    ) or [UNDETERMINED]
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    indexed = totals.select(
        "fold", F.array_position(F.lit(languages), F.col("lang")) - 1, "bucket", "count"
    )
    fold, lang_index, bucket, count = (
        column.to_numpy() for column in indexed.toArrow().columns
    )
    counts = np.zeros((1 + folds, len(languages), 1 << _BUCKET_BITS))
    counts[fold, lang_index, bucket] = count
    all_counts = counts.sum(axis=0)
    tables = [
        _log_probabilities(all_counts),
        *(_log_probabilities(all_counts - held_out) for held_out in counts[1:]),
    ]
    return TextModel(tuple(languages), np.stack(tables))


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    smoothing: float = 10.0,
    left_out: Column | None = None,
) -> DataFrame:
    """Return ``page_id, host, declared_lang, text_lang, lang, confidence`` for each ``page_id, url, html`` row.

    ``lang`` is the most likely of the model's languages and ``confidence`` is its posterior probability; ties are
    broken by code point order. ``text_lang`` is the prediction from the text alone, or null if all languages tie.
    ``smoothing`` is the weight, in pages, that each level's prior gives to its parent level. ``left_out`` should
    be :meth:`TextModel.fold` for pages in the training set and null for all others.

    Pages with null or empty HTML are classified by URL. Pages without a host are pooled into one group and get a
    null ``host``. A declared language unknown to the model is reported but not used. All text is scored except
    comments, scripts, styles, and closed ``nav``, ``footer`` and ``aside`` elements. Rows with null or duplicate
    ids are each counted and returned, extra columns are ignored, and empty input gives empty output.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, got {smoothing}")
    signals = materialize(
        _extract_language_signals(
            pages, model, F.lit(0) if left_out is None else F.zeroifnull(left_out)
        )
    )
    declared = _declaration_likelihoods(signals, model.languages, smoothing)
    page_votes = signals.withColumn(
        "votes", _normalize_weights(_elementwise_product(F.col("of_text"), declared))
    )
    host_counts = _smoothed_host_counts(page_votes, model.languages, smoothing)
    posterior = _normalize_weights(
        _elementwise_product(
            F.col("votes"), _subtract_votes(F.col("counts"), F.col("votes"))
        )
    )

    def argmax_language(column: str) -> Column:
        return F.element_at(
            F.lit(list(model.languages)),
            F.array_position(column, F.array_max(column)).cast("int"),
        )

    return (
        salted_join(page_votes, host_counts, "host")
        .withColumn("posterior", posterior)
        .select(
            "page_id",
            F.nullif("host", F.lit("")).alias("host"),
            "declared_lang",
            F.when(
                F.array_max("of_text") > F.array_min("of_text"),
                argmax_language("of_text"),
            ).alias("text_lang"),
            argmax_language("posterior").alias("lang"),
            F.array_max("posterior").alias("confidence"),
        )
    )


def _assign_fold(folds: int) -> Column:
    return 1 + F.pmod(F.xxhash64("text"), F.lit(folds)) if folds else F.lit(0)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    pooled = probs.mean(axis=0) + 1 / counts.shape[1]
    return np.log(
        (1 - _POOLED_WEIGHT) * probs + _POOLED_WEIGHT * pooled / pooled.sum()
    ).astype(np.float32)


def _extract_language_signals(
    pages: DataFrame, model: TextModel, left_out: Column
) -> DataFrame:
    model_bc = broadcast_model(pages.sparkSession, model)
    markup = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(markup, _MARKUP_PATTERN, " ").cast("binary")
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
            for pattern in _DECLARED_LANG_PATTERNS
        )
    )
    return pages.select(
        "page_id",
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1).alias(
            "host"
        ),
        F.lower(declared).alias("declared_lang"),
        sliced_udf(
            lambda *args: model_bc.value.likelihoods(*args),
            "array<double>",
            text,
            left_out,
        ).alias("of_text"),
    )


def _declaration_likelihoods(
    signals: DataFrame, languages: tuple[str, ...], smoothing: float
) -> Column:
    """Estimate P(declared | language) for each language, from the pages that declare a known language."""
    num_langs = len(languages)
    counts = smoothing * (
        _DECLARED_LANG_RELIABILITY * np.eye(num_langs)
        + (1 - _DECLARED_LANG_RELIABILITY) / num_langs
    )
    # Weight each page by its likelihood margin, since an ambiguous text says nothing about the declaration.
    margin = F.transform(
        "of_text", lambda likelihood: F.greatest(2 * likelihood - 1, F.lit(0.0))
    )
    margins = signals.filter(F.col("declared_lang").isin(*languages)).select(
        "declared_lang", margin.alias("lead")
    )
    for declared, observed in (
        margins.groupBy("declared_lang")
        .agg(_elementwise_sum("lead", num_langs))
        .collect()
    ):
        counts[languages.index(declared)] += observed
    confusion_matrix = F.array(*(F.lit(row) for row in counts / counts.sum(axis=0)))
    by_declaration = F.map_from_arrays(F.lit(list(languages)), confusion_matrix)
    return F.coalesce(
        F.try_element_at(by_declaration, "declared_lang"), F.lit(np.ones(num_langs))
    )


def _smoothed_host_counts(
    page_votes: DataFrame, languages: tuple[str, ...], smoothing: float
) -> DataFrame:
    """Return ``host, counts``: each host's summed page votes plus ``smoothing`` pseudo-counts from its parent levels.

    Each child's prior excludes the child's own votes from the parent's counts, so no page is counted twice.
    """
    votes = _elementwise_sum("votes", len(languages))
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    hosts = materialize(
        page_votes.groupBy("host").agg(votes).withColumn("domain", domain)
    )
    domains = materialize(
        hosts.groupBy("domain")
        .agg(votes)
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    global_prior = 1 + np.array(domains.agg(votes).first().votes)
    global_prior /= global_prior.sum()

    def smooth_counts(prior: Column) -> Column:
        return F.zip_with(
            "votes", prior, lambda vote, prob: vote + smoothing * prob
        ).alias("counts")

    suffix_prior = F.lit(global_prior)
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in COUNTRY_SUFFIXES:
            country_prior = F.lit(
                _COUNTRY_SUFFIX_RELIABILITY * one_hot
                + (1 - _COUNTRY_SUFFIX_RELIABILITY) * global_prior
            )
            suffix_prior = F.when(
                F.col("suffix").isin(*COUNTRY_SUFFIXES[language]), country_prior
            ).otherwise(suffix_prior)
    smoothed = materialize(
        domains.groupBy("suffix")
        .agg(votes)
        .select("suffix", smooth_counts(suffix_prior))
    )
    for level, key, parent_key in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        prior = _normalize_weights(_subtract_votes(F.col("counts"), F.col("votes")))
        smoothed = materialize(
            salted_join(level, smoothed, parent_key).select(key, smooth_counts(prior))
        )
    return smoothed


def _elementwise_sum(column: str, size: int) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(column)[index])) for index in range(size))
    ).alias(column)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _subtract_votes(counts: Column, votes: Column) -> Column:
    """Subtract elementwise, clamping to a small positive value to guard against rounding errors."""
    return F.zip_with(
        counts, votes, lambda count, vote: F.greatest(count - vote, F.lit(1e-12))
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, normalize)


def _trigram_buckets(text: bytes) -> np.ndarray:
    """The buckets of the trigrams around each letter, once character references are resolved and case is folded."""
    normalized = (
        html.unescape(
            _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text.decode(errors="replace"))
        )
        .lower()
        .encode()
    )
    data = np.frombuffer(
        b" " + normalized.translate(_LETTERS_ONLY_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).compress(
        data[1:-1] != ord(" ")
    )
    # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_key = defaultdict(list)
        for row, key in enumerate(
            zip(batch["fold"].to_pylist(), batch["lang"].to_pylist())
        ):
            rows_by_key[key].append(row)
        for (fold, language), rows in rows_by_key.items():
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for text in batch["bytes"].take(rows):
                np.add.at(counts, _trigram_buckets(text.as_py()), 1)
            buckets = np.flatnonzero(counts)
            keys = {
                "fold": pa.repeat(fold, len(buckets)),
                "lang": pa.repeat(language, len(buckets)),
            }
            yield pa.record_batch(keys | {"bucket": buckets, "count": counts[buckets]})
