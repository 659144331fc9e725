"""Language identification in two steps: first the family, then the language among its relatives.

Each step is a contest of one-versus-one linear support vector machines over hashed letter n-grams. A machine
that sees only two close relatives spends all its weights on what tells them apart.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    xxhash64,
)

from videolake.llm.rows import with_struct_fields
from videolake.llm.tasks import map_rows, apply_text_udf
from videolake.operators.selection import top_per_group

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000

# The ISO 639-1 codes of languages that have close relatives. Any other language is a family by itself.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

# With 64 KB of weights each, this many machines make a broadcast of 128 MB.
MAX_MACHINES = 2000

_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_PACKED_ENTRY = np.dtype([("feature", "<u2"), ("value", "<f2")])
_LONGEST_NGRAM = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = 3
_PENALTY = 1.0
_EPOCHS = 10
_MARGIN_TO_LOG_ODDS = 4.0


class _OneVsOneGroup(NamedTuple):
    """Rival groups of languages. Their pairs' machines are numbered from `first_machine` on."""

    rivals: list[tuple[str, ...]]
    first_machine: int

    def pairs(self) -> Iterator[tuple[int, tuple[int, int]]]:
        return enumerate(combinations(range(len(self.rivals)), 2), self.first_machine)


def identify_languages(
    docs: DataFrame,
    examples: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> DataFrame:
    """Learn from `examples` (`text`, `lang`), and add `lang_pred` and `score` for each whole `text` of `docs`.

    At most `examples_per_language` distinct texts of a language, chosen by hash, are learnt from; those without a
    language or a letter are not. The score, from 0 to 1, grows with the narrowest win in each of the two steps.
    Tied votes go to the larger sum of margins, then to the first code. A text that is null or has no letter is
    `und` with score 0, as is every text if there are no examples. All rows stay, repeated ones too, and the two
    new columns replace any of the same names.
    """
    labelled = examples.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    distinct = approx_count_distinct(xxhash64("text"))
    sizes = dict(
        labelled.groupBy("lang").agg(distinct).limit(MAX_MACHINES + 2).collect()
    )
    if not sizes:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    contests = _build_one_vs_one_groups(sorted(sizes), families)
    trained = _train_svms(
        _sample_training_features(labelled, sizes, examples_per_language), contests
    )
    weights = docs.sparkSession.sparkContext.broadcast(trained)

    def predict(text: bytes) -> tuple[str, float]:
        features, values = extract_ngram_features(text)
        if not features.size:
            return UNDETERMINED, 0.0
        margins = (values @ weights.value[features]).tolist()
        family, family_score = _predict_by_vote(contests[0], margins)
        member, member_score = _predict_by_vote(contests[1 + family], margins)
        return contests[0].rivals[family][member], family_score * member_score

    return with_struct_fields(
        docs, apply_text_udf(predict, "struct<lang_pred: string, score: double>")
    )


def extract_ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A sparse unit vector, as positions and values: the roots of the shares of the text's hashed n-grams.

    Case is ignored, and whatever stands between letters is one blank. Without letters the vector is empty.
    """
    codes = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    letters = np.strings.isalpha(codes.view("<U1"))
    if not letters.any():
        return np.zeros(0, np.intp), np.zeros(0, np.float32)
    codes = np.where(letters, codes, np.uint32(ord(" ")))[
        letters | np.concatenate(([True], letters[:-1]))
    ]
    hashes = np.zeros(len(codes) + 1, np.uint32)
    counts = np.zeros(_FEATURES, np.int64)
    for last in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + codes[last:]) * _MULTIPLIER
        np.add.at(counts, hashes >> (32 - _FEATURE_BITS), 1)
    features = np.flatnonzero(counts > 0)
    present = counts[features]
    return features, np.sqrt(present / present.sum()).astype(np.float32)


def _build_one_vs_one_groups(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[_OneVsOneGroup]:
    """The contest between the families, and then that within each family."""
    family_of = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    members = defaultdict(list)
    for language in languages:
        code = re.split("[-_]", language.lower())[0]
        members[family_of.get(code, code)].append(language)
    contests, machines = [], 0
    for rivals in [
        list(map(tuple, members.values())),
        *(list(zip(own)) for own in members.values()),
    ]:
        contests.append(_OneVsOneGroup(rivals, machines))
        machines += len(rivals) * (len(rivals) - 1) // 2
    if machines > MAX_MACHINES:
        raise ValueError(
            f"These languages need over {MAX_MACHINES} machines; group more of them into families."
        )
    return contests


def _sample_training_features(
    labelled: DataFrame, sizes: Mapping[str, int], limit: int
) -> DataFrame:
    """The features of each language's `limit` texts of least hash: of the whole text, and of a few of its words.

    The excerpts teach the machines what very short texts look like.
    """

    def vectors(text: bytes) -> list[bytes]:
        words = text.split()
        excerpt = b" ".join(words[len(words) // 2 :][: 1 + len(words) % _EXCERPT_WORDS])
        return [
            np.rec.fromarrays(extract_ngram_features(part), _PACKED_ENTRY).tobytes()
            for part in (text, excerpt)
        ]

    # About twice the limit passes this filter, so the ranking sees a bounded number of distinct texts.
    shares = map_from_arrays(
        lit(list(sizes)), lit([2.0 * limit / size for size in sizes.values()])
    )
    drawn = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    drawn = drawn.filter(col("draw") <= shares[col("lang")]).distinct()
    chosen = top_per_group(drawn, ["lang"], ["draw", "text"], limit, "place")
    return chosen.select(
        "lang", "place", apply_text_udf(vectors, "array<binary>").alias("vectors")
    )


def _train_svms(sample: DataFrame, contests: Sequence[_OneVsOneGroup]) -> np.ndarray:
    """Fit every machine in a task, on its two sides' examples. Gives one column of weights per machine."""
    sides = [
        (language, machine, sign)
        for contest in contests
        for machine, pair in contest.pairs()
        for rival, sign in zip(pair, (1, -1))
        for language in contest.rivals[rival]
    ]
    weights = np.zeros(
        (_FEATURES, len({machine for _, machine, _ in sides})), np.float32
    )
    if not sides:
        return weights

    def fit_machines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for machine, own in groupby(rows, itemgetter(0)):
            examples = [
                (sign, np.frombuffer(vector, _PACKED_ENTRY))
                for _, sign, vectors in own
                for vector in vectors
            ]
            yield machine, _fit_svm(examples).astype(np.float32).tobytes()

    roles = sample.sparkSession.createDataFrame(
        sides, "lang string, machine int, sign int"
    )
    dealt = sample.join(broadcast(roles), "lang").repartitionById(
        weights.shape[1], "machine"
    )
    ordered = dealt.sortWithinPartitions("machine", "lang", "place").select(
        "machine", "sign", "vectors"
    )
    for machine, fitted in map_rows(
        ordered, fit_machines, "machine int, weights binary"
    ).collect():
        weights[:, machine] = np.frombuffer(fitted, np.float32)
    return weights


def _fit_svm(examples: Sequence[tuple[int, np.ndarray]]) -> np.ndarray:
    """A linear SVM with squared hinge loss, for packed unit vectors that each come with their side's sign.

    See Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008.
    """
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * _PENALTY)
    random = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for at in random.permutation(len(examples)):
            sign, vector = examples[at]
            features = vector["feature"].astype(np.intp)
            values = sign * vector["value"].astype(float)
            gradient = weights[features] @ values - 1 + ridge * duals[at]
            step = max(-duals[at], -gradient / (1 + ridge))
            duals[at] += step
            weights[features] += step * values
    return weights


def _predict_by_vote(
    contest: _OneVsOneGroup, margins: Sequence[float]
) -> tuple[int, float]:
    """The rival with the most wins, and a score for its worst result. Without opponents that is 1."""
    results: list[list[float]] = [[] for _ in contest.rivals]
    for machine, (first, second) in contest.pairs():
        results[first].append(margins[machine])
        results[second].append(-margins[machine])
    best = max(results, key=lambda own: (sum(margin > 0 for margin in own), sum(own)))
    return results.index(best), float(
        1 / (1 + np.exp(-_MARGIN_TO_LOG_ODDS * min(best, default=np.inf)))
    )
