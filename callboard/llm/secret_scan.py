"""Find credentials in text, with built-in functions only.

Fixed patterns find the well-known shapes. Any other long token is put to two character Markov
models, one of random strings and one of ordinary identifiers, and is reported if the first
explains it better by a margin.
"""

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.columns import (
    let,
    find_matches,
    prefix_sums,
    text_or_empty,
    total,
    with_struct_fields,
)

# The characters of a token. All others share one more state of the models.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
RANDOM_KIND = "random"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_=-]"
_PHRASE_PATTERN = "[A-Za-z]+( [A-Za-z]+){0,2}"
_NUM_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose whole matches are secrets if ``group`` has ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    def accepts(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_chars
        )


# An assignment to a telling name, a cloud access key id, and a long hexadecimal string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class MarkovModels:
    """Per pair of states, the log of how much likelier that step is in a random string."""

    log_ratios: Sequence[float]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of a token per step; null if it has under two characters."""
        table = F.from_json(F.lit(json.dumps(list(self.log_ratios))), "array<double>")
        evidence = total(
            F.transform(_transition_indices(token), lambda step: table[step]), "double"
        )
        return F.when(F.length(token) > 1, evidence / (F.length(token) - 1))


def train_models(samples: DataFrame, *, smoothing: float = 0.5) -> MarkovModels:
    """Fit both first-order models to rows of ``token`` and ``is_secret``.

    Rows with a null are ignored, and repeated rows count each time. A model without samples finds
    all steps equally likely, so with no samples at all every score is 0.
    """
    counted = (
        samples.select("token", "is_secret")
        .dropna()
        .select(
            "is_secret", F.explode(_transition_indices(F.col("token"))).alias("step")
        )
        .groupBy("is_secret", "step")
        .count()
    )
    counts = np.full((2, _NUM_STATES, _NUM_STATES), smoothing)
    for is_secret, step, count in counted.collect():
        counts[(int(is_secret), *divmod(step, _NUM_STATES))] += count
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return MarkovModels((random - ordinary).round(3).ravel().tolist())


def generate_labelled_samples(
    docs: DataFrame,
    *,
    sample_documents: int = 1_000,
    per_class: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Samples for a corpus that has none: at most ``per_class`` rows of either label.

    Ordinary identifiers are spelled in the usual styles from runs of up to three words of about
    ``sample_documents`` seeded documents. Secrets are seeded random bits in the usual encodings.
    """
    one_in = max(1, docs.count() // sample_documents)
    chosen = docs.filter(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(one_in)) == 0
    )
    draw = F.xxhash64(F.lit(seed), "phrase")
    phrases = (
        chosen.select(
            F.explode(find_matches(F.col("text"), _PHRASE_PATTERN)).alias("phrase")
        )
        .distinct()
        .orderBy(draw, "phrase")
        .limit(per_class)
    )

    def sample(is_secret: bool, styles: list[Column]) -> Column:
        token = F.array(*styles)[F.pmod(draw, F.lit(len(styles))).cast("int")]
        return F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))

    ordinary = sample(False, _identifier_styles(F.col("phrase"), draw))
    return phrases.select(
        F.inline(F.array(ordinary, sample(True, _random_styles(draw))))
    )


def scan_secrets(
    docs: DataFrame,
    models: MarkovModels,
    *,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_token_chars: int = 16,
    min_score: float = 1.0,
) -> DataFrame:
    """Add ``secrets``: each find's ``start`` and exclusive ``end`` in code points, and ``kind``.

    Finds are ordered by start, then by kind as in ``shapes``. Last comes ``random``, for tokens
    of ``min_token_chars`` or more that score at least ``min_score``. Finds of one kind never
    overlap; those of different kinds may.

    Every row is scanned on its own whole text, without a shuffle, so ids, repeated rows and empty
    tables need no care. A null or empty text has no finds.
    """
    text = text_or_empty()
    finders = [(shape.pattern, shape.accepts) for shape in shapes]
    tokens = f"{_TOKEN_CHARACTER}{{{min_token_chars},}}"
    finders.append((tokens, lambda token: models.score(token) >= min_score))
    found = F.concat(
        *(
            _find_match_spans(text, order, *finder)
            for order, finder in enumerate(finders)
        )
    )
    kinds = F.lit([*(shape.kind for shape in shapes), RANDOM_KIND])
    secrets = F.transform(
        F.sort_array(found),
        lambda find: find.withField("kind", kinds[find["order"]]).dropFields("order"),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def _find_match_spans(
    text: Column, order: int, pattern: str, accepts: Callable[[Column], Column]
) -> Column:
    """The accepted matches of a pattern, placed by summing the lengths of gaps and matches."""

    def find(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        place = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end")
        )
        return F.when(accepts(match), place)

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        strides = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        finds = F.array_compact(F.zip_with(found, prefix_sums(strides), find))
        return F.when(F.exists(found, lambda match: accepts(match)), finds).otherwise(
            F.array()
        )

    return let(find_matches(text, pattern), placed)


def _transition_indices(token: Column) -> Column:
    """The number of each transition between neighbouring characters."""
    states = F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )
    return let(
        states,
        lambda known: F.array_compact(
            F.transform(
                known, lambda state, at: state * _NUM_STATES + F.get(known, at + 1)
            )
        ),
    )


def _identifier_styles(phrase: Column, draw: Column) -> list[Column]:
    lower = F.lower(phrase)
    capitalised = F.initcap(phrase)
    upper = F.upper(phrase)
    digits = F.shiftrightunsigned(F.xxhash64(draw), 1).cast("string")

    def joined(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    return [
        *(joined(lower, separator) for separator in ("", "_", "-", "/", "=")),
        *(joined(capitalised, separator) for separator in ("", "-")),
        *(joined(upper, separator) for separator in ("", "_")),
        F.concat(joined(capitalised, ""), F.right(digits, F.lit(2))),
        F.concat_ws("_", joined(lower, "_"), F.right(digits, F.lit(4))),
        F.regexp_replace(digits, r"(\d{4})(\d\d)", "$1-$2-"),
    ]


def _random_styles(draw: Column) -> list[Column]:
    hexadecimal = F.sha2(draw.cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(hexadecimal)), F.lit(42))
    alphanumeric = F.translate(base64, "+/", "")
    return [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
