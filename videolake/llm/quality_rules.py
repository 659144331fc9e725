"""Quality filtering with count-based heuristics and a likelihood ratio, using only native Spark expressions.

The ratio compares two multinomial distributions over hashed unigrams and bigrams, fitted to trusted text and to the
raw corpus (Xie et al., "Data selection for language models via importance resampling", 2023).
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from videolake.functions.binding import bind
from videolake.llm.rows import with_struct_fields
from videolake.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.2
BUCKET_BITS = 16

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3
_POSITION_MASK = 2**32 - 1
_PSEUDO_COUNTS = 10

# N-gram model tokens: runs of ASCII punctuation, or runs of any other non-whitespace characters.
_TOKEN = r"[^\s\p{Punct}]++|\p{Punct}++"


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Evaluate each `text` in `docs` against the `trusted` corpus. Both are counted in full, including duplicate rows.

    Adds the `text_statistics` fields and the following, overwriting any columns with the same names:
    - `base_failed`: the text has fewer than 50 words, or more than half of them are in repeated trigrams;
    - `log_ratio`: the mean of log P(trusted) - log P(raw) over the text's n-grams, or 0 if it has none;
    - `kept`: the base rules pass and the ratio is at least `min_log_ratio`.

    Null text is treated as empty and fails the base rules. If there is no trusted text, every ratio is 0.
    """
    log_ratio = _mean_weight(_bucket_log_ratios(docs, trusted, 2**bucket_bits))
    scored = with_struct_fields(docs, text_statistics(col("text"))).withColumn(
        "log_ratio", log_ratio
    )
    word_count = col("n_words")
    failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def text_statistics(text: Column) -> Column:
    """Compute a struct of text statistics, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": bind(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _repeated_word_count(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(regexp_extract_all(text, lit(_WORD), 0), compute_counts)


def _repeated_word_count(words: Column) -> Column:
    """Count words in repeated n-grams, found by sorting. Prefilter by hash, as integers sort faster than strings."""

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def pack_hash_and_position(_: Column, pos: Column) -> Column:
        return xxhash64(*get_ngram(pos)).bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)

    def resolve_candidate(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(_POSITION_MASK)
        return struct(concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at"))

    first_words = F.slice(
        words, 1, greatest(size(words) - _REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    candidates = _filter_duplicates(
        transform(first_words, pack_hash_and_position),
        lambda entry: shiftright(entry, 32),
    )
    starts = _filter_duplicates(
        transform(candidates, resolve_candidate), lambda entry: entry["words"]
    )["at"]
    positions = transform(
        starts, lambda start: sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose `key` occurs more than once. Sorting the entries must also order them by `key`."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind(sort_array(entries), keep_adjacent_duplicates)


def _hashed_tokens() -> Column:
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _ngram_buckets(
    tokens: Column, token: Column, pos: Column, num_buckets: int
) -> list[Column]:
    """Return the buckets of the unigram and the bigram that end at a hashed token."""
    bigram_hash = shiftright(token, 32).bitwiseXOR(zeroifnull(get(tokens, pos - 1)))
    return [token.bitwiseAND(num_buckets - 1), bigram_hash.bitwiseAND(num_buckets - 1)]


def _bucket_log_ratios(
    raw: DataFrame, trusted: DataFrame, num_buckets: int
) -> list[float]:
    """Compute log P(trusted) - log P(raw) for each bucket.

    The ratio is the observed trusted count over the count expected under the raw distribution. Both are smoothed
    with pseudo-counts, so a rare n-gram that happens to be absent from the trusted text gets a weight near zero.
    """
    texts = raw.select("text", lit(False).alias("is_trusted")).union(
        trusted.select("text", lit(True))
    )
    tokens = texts.withColumn("tokens", _hashed_tokens()).select(
        "*", posexplode_outer("tokens").alias("at", "token")
    )
    bucket_ids = array(
        *_ngram_buckets(col("tokens"), col("token"), col("at"), num_buckets)
    )
    ngrams = tokens.dropna(subset="token").select(
        "is_trusted", explode(bucket_ids).alias("bucket")
    )
    trusted_count = count_if("is_trusted")
    raw_count = count_if(~col("is_trusted"))
    counts = materialize(
        ngrams.groupBy("bucket").agg(
            trusted_count.alias("trusted"), raw_count.alias("raw")
        )
    )
    trusted_total, raw_total = counts.agg(
        zeroifnull(F.sum("trusted")), zeroifnull(F.sum("raw"))
    ).first()

    expected_count = col("raw") / raw_total * trusted_total
    log_ratio = log(
        (col("trusted") + _PSEUDO_COUNTS) / (expected_count + _PSEUDO_COUNTS)
    )
    log_ratio_by_bucket = dict(
        counts.filter(col("raw") > 0).select("bucket", F.round(log_ratio, 4)).collect()
    )
    return [log_ratio_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets)]


def _mean_weight(weights: list[float]) -> Column:
    # Pass the weights as one JSON literal so they reach the JVM in a single call and are constant-folded there.
    weight_table = from_json(
        lit(json.dumps(weights, separators=(",", ":"))), "array<double>"
    )

    def compute_mean(tokens: Column) -> Column:
        def get_weight(token: Column, pos: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                tokens, token, pos, len(weights)
            )
            return weight_table[unigram_bucket] + weight_table[bigram_bucket]

        total = aggregate(
            transform(tokens, get_weight), lit(0.0), lambda acc, weight: acc + weight
        )
        return total / greatest(2 * size(tokens), lit(1))

    return bind(_hashed_tokens(), compute_mean)
