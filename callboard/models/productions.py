"""Group shows of the same work into productions by fuzzy matching their titles.

Titles with the same words share one normalized title, the ``spelling``. A spelling is a variant of
another, its base, if

- it contains the base as a delimited segment, as in ``"Tin Waltz" Encore`` or ``Tin Waltz - Leeds``;
- it is one typo away from a base that is performed much more often, unless it recurs with its own
  cast, as with ``Team B Stage`` versus ``Team A Stage``;
- it is one typo away or has the base as a prefix, and the two casts overlap enough; or
- it adds a suffix, such as ``Matinée``, for which the casts usually overlap enough.

Each variant links to only one base, so that a title mentioning two works does not merge them. The
base with the largest qualifying cast overlap is chosen, falling back to the most performed. A
production is a connected component of spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.evaluation import with_columns_once
from callboard.functions.titles import title_words
from callboard.operators.components import connected_components
from callboard.operators.skew import (
    choose_fixed_partition_count,
    tiled_join,
    with_group_totals,
)
from callboard.state import State
from callboard.workspace import materialize

_TITLE_DELIMITER_PATTERN = r'\s\p{Pd}\s|[:;,|/\\\n"“”«»()\[\]]'

ESTABLISHED_RATIO = 3
MIN_SHARED_MEMBERS, MIN_SHARED_FRACTION = 2, 1 / 3
MIN_SUFFIX_FREQUENCY = 3
_TYPO_WINDOWS = 12


def match_productions(state: State) -> DataFrame:
    """Return each show with its production's id, most frequent title and show count.

    ``production_id`` is the minimum schedule id in the production. A show whose title has no words
    forms its own production.
    """
    titles = _aggregate_titles(state.shows)
    spellings = titles.filter("first_id = spelling_id").select(
        "spelling_id", "spelling", "shows"
    )
    candidates = materialize(
        _find_substring_candidates(titles, spellings).unionByName(
            _find_typo_candidates(spellings), allowMissingColumns=True
        )
    )
    confirmed = _confirm_variants(_with_cast_overlap(candidates, titles, state))
    best_base = F.expr(
        "min_by(base_id, (if(agrees, -shared, 0), -base_shows, base_id))"
    )
    components = connected_components(confirmed.groupBy("spelling_id").agg(best_base))
    clustered_titles = titles.join(
        components.toDF("spelling_id", "production_id"), "spelling_id", "left"
    )
    title_sort_key = F.struct(-F.col("title_shows"), F.length("title"), "title")
    productions = with_group_totals(
        clustered_titles.withColumn(
            "production_id", F.coalesce("production_id", "spelling_id")
        ),
        ["production_id"],
        production_title=F.min_by("title", title_sort_key),
        production_shows=F.sum("title_shows"),
    )
    return state.shows.join(productions, "title", "left").select(
        "schedule_id",
        "title",
        F.coalesce("production_id", "schedule_id").alias("production_id"),
        "production_title",
        F.coalesce("production_shows", F.lit(1)).alias("production_shows"),
    )


def _aggregate_titles(shows: DataFrame) -> DataFrame:
    """Return one row per distinct title, with its spelling's id and show count."""
    titles = (
        shows.groupBy("title")
        .agg(F.min("schedule_id").alias("first_id"), F.count("*").alias("title_shows"))
        .withColumn("spelling", title_words("title"))
        .filter(F.col("spelling") != "")
    )
    aggregations = {"spelling_id": F.min("first_id"), "shows": F.sum("title_shows")}
    return materialize(with_group_totals(titles, ["spelling"], **aggregations))


def _find_substring_candidates(titles: DataFrame, spellings: DataFrame) -> DataFrame:
    """Pair each spelling with those that match a delimited segment or word prefix of its title."""
    word_count = F.size(F.split("spelling", " "))

    def take_words(n: Column) -> Column:
        """Return the first ``n`` words of the spelling, or the last ``-n`` if ``n`` is negative."""
        return F.call_function("substring_index", F.col("spelling"), F.lit(" "), n)

    def build_part(text: Column, suffix_hash: Column) -> Column:
        return F.struct(F.xxhash64(text).alias("part"), suffix_hash.alias("ending"))

    no_suffix = F.lit(None).cast("long")
    segments = F.transform(
        F.split("title", _TITLE_DELIMITER_PATTERN),
        lambda t: build_part(title_words(t), no_suffix),
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), "words"),
        lambda n: build_part(take_words(n), F.xxhash64(take_words(n - F.col("words")))),
    )
    bases = _as_bases(spellings)
    return (
        titles.withColumn("words", word_count)
        .select("spelling_id", F.inline(F.concat(segments, prefixes)))
        .join(bases.withColumn("part", F.xxhash64("base")), "part")
        .filter("spelling_id != base_id")
        .groupBy("spelling_id", "base_id", "base_shows")
        .agg(
            F.bool_or(F.isnull("ending")).alias("is_set_off"),
            F.max("ending").alias("ending"),
        )
    )


def _find_typo_candidates(spellings: DataFrame) -> DataFrame:
    """Pair each spelling with more frequent ones that differ by one edit or transposition.

    Such a pair is identical outside one of a fixed number of overlapping windows, sized for the
    shorter spelling. The text outside each window is hashed into a blocking key, and only
    spellings that share a key are compared.
    """
    length, span = F.length("spelling"), F.col("span")
    window_width = F.ceil(span / _TYPO_WINDOWS).cast("int")
    prefix = F.left("spelling", "start")
    suffix = F.right("spelling", span - F.col("start") - window_width - 1)
    blocking_keys = materialize(
        spellings.withColumn("span", F.explode(F.array(length - 1, length)))
        .filter(span > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), span - 1, window_width)))
        .select("spelling_id", "shows", F.xxhash64(span, prefix, suffix).alias("mask"))
    )
    candidate_pairs = (
        tiled_join(
            blocking_keys, blocking_keys.toDF("base_id", "base_shows", "mask"), ["mask"]
        )
        .filter("base_shows > shows OR base_shows = shows AND base_id < spelling_id")
        .select("spelling_id", "base_id")
        # Use a fixed partition count: the id pairs are small, but each needs a full title comparison.
        .repartition(
            choose_fixed_partition_count(blocking_keys), "spelling_id", "base_id"
        )
        .distinct()
        .join(spellings, "spelling_id")
        .join(_as_bases(spellings), "base_id")
    )
    is_anagram = "sort_array(split(spelling, '')) = sort_array(split(base, ''))"
    return (
        with_columns_once(candidate_pairs, edits=F.levenshtein("spelling", "base", 2))
        .filter(f"edits = 1 OR edits = 2 AND {is_anagram}")
        .withColumn(
            "is_rare_slip", F.col("base_shows") >= F.col("shows") * ESTABLISHED_RATIO
        )
        .select("spelling_id", "base_id", "base_shows", "shows", "is_rare_slip")
    )


def _with_cast_overlap(
    candidates: DataFrame, titles: DataFrame, state: State
) -> DataFrame:
    """Add each candidate's count of ``performers`` and the count ``shared`` with its base."""
    performers = materialize(
        state.shows.join(titles, "title")
        .select("schedule_id", "spelling_id")
        .join(state.seats(), "schedule_id")
        .select("spelling_id", "member_id")
        .distinct()
    )
    pair_keys = ["spelling_id", "base_id"]
    base_performers = performers.toDF("base_id", "member_id").withColumn(
        "in_base", F.lit(True)
    )
    overlaps = (
        tiled_join(
            candidates.select(*pair_keys).distinct(), performers, ["spelling_id"]
        )
        .join(base_performers, ["base_id", "member_id"], "left")
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("performers"), F.count("in_base").alias("shared"))
    )
    return materialize(
        candidates.join(overlaps, pair_keys, "left").fillna(0, ["performers", "shared"])
    )


def _confirm_variants(candidates: DataFrame) -> DataFrame:
    """Keep candidates that are variants of their base; ``agrees`` flags sufficient cast overlap."""
    min_overlap = F.greatest(
        F.lit(MIN_SHARED_MEMBERS), F.col("performers") * MIN_SHARED_FRACTION
    )
    # Typo candidates have no suffix, so give each a unique key to keep them in separate groups.
    suffix_key = F.coalesce("ending", F.xxhash64("spelling_id", "base_id"))
    flagged = candidates.withColumns(
        {"agrees": F.col("shared") >= min_overlap, "ending": suffix_key}
    )
    aggregations = {"uses": F.count("*"), "agreeing": F.count_if("agrees")}
    return with_group_totals(flagged, ["ending"], **aggregations).filter(
        f"""is_set_off OR agrees
        OR is_rare_slip AND NOT (shows > 1 AND performers >= {MIN_SHARED_MEMBERS})
        OR agreeing >= greatest({MIN_SUFFIX_FREQUENCY}, uses / 2)"""
    )


def _as_bases(spellings: DataFrame) -> DataFrame:
    return spellings.toDF("base_id", "base", "base_shows")
