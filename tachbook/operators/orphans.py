"""Find orphan aircraft ids (in the flight log but not the snapshot) and fuzzy-match them to registered ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tachbook.functions.dates import parse_iso_date
from tachbook.functions.hours import (
    add_hours,
    finite_or_null,
    is_plausible_duration,
    zero_if_null,
    round_hours,
    rounded_sum,
)
from tachbook.functions.text import plain_id
from tachbook.operators.fleet import register, get_registered_ids
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

# Ids longer than this use wider wildcards to cap the number of join keys.
_MAX_WILDCARDS = 32


def find_orphan_ids(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Return logged aircraft ids missing from the snapshot, with their unattributed hours and date range."""
    return (
        flights.filter(col("aircraft_id").isNotNull())
        .withColumn("flown_on", parse_iso_date(col("flight_date")))
        .groupBy("aircraft_id")
        .agg(
            count("*").alias("flight_rows"),
            rounded_sum(finite_or_null(col("flight_duration_hours"))).alias(
                "lost_hours"
            ),
            F.min("flown_on").alias("first_flown_on"),
            F.max("flown_on").alias("last_flown_on"),
        )
        .join(get_registered_ids(aircraft), "aircraft_id", "left_anti")
    )


def _wildcard_join_keys(normalized_id: Column, target_length: Column) -> Column:
    """Return join keys matching ``normalized_id`` to registered ids of ``target_length``, or none if that is 0.

    Each key hashes the ``head`` characters before a wildcard and the ``tail`` characters after it.
    """
    width = ceil(target_length / _MAX_WILDCARDS).cast("int")

    def build_key(prefix_len: Column) -> Column:
        suffix_len = greatest(target_length - prefix_len - width, lit(0))
        pattern = xxhash64(
            target_length,
            left(normalized_id, prefix_len),
            right(normalized_id, suffix_len),
        )
        return struct(
            pattern.alias("pattern"), prefix_len.alias("head"), suffix_len.alias("tail")
        )

    return when(
        target_length > 0,
        transform(sequence(lit(0), target_length - 1, width), build_key),
    ).otherwise(array())


def _wildcard_edit_distance(source: Column, target: Column) -> Column:
    """Return the edit distance of two normalized ids sharing a pattern if it is 0 or 1, otherwise -1 or null."""
    prefix_len = col("head")
    suffix_len = col("tail")
    affixes_match = (left(source, prefix_len) == left(target, prefix_len)) & (
        right(source, suffix_len) == right(target, suffix_len)
    )
    infixes = (
        substring(value, prefix_len + 1, F.length(value) - prefix_len - suffix_len)
        for value in (source, target)
    )
    return when(affixes_match, levenshtein(*infixes, 1))


def match_orphan_ids(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Match each orphan id to registered ids within edit distance 1, ignoring case and punctuation.

    Both sides are joined on patterns with a wildcard at the edited position. Any two normalized ids
    one edit apart share a pattern, and at most 36 normalized registered ids match a pattern, so the join
    finds every match and scales linearly with total id length. Above 32 characters, a wildcard spans several
    characters, so more ids may match a pattern but the cost of an id's patterns stays linear in its
    length. Patterns are generated only if the other side has an id whose length differs by at most 1.
    """
    normalized_id = col("plain")
    length = F.length("plain")
    registered_ids = get_registered_ids(aircraft)

    def with_normalized_id(ids: DataFrame) -> DataFrame:
        return ids.withColumn("plain", plain_id(col("aircraft_id"))).filter(
            normalized_id != ""
        )

    def filter_by_length(ids: DataFrame, other_ids: DataFrame) -> DataFrame:
        lengths = other_ids.agg(collect_set(length)).scalar()
        return ids.filter(
            arrays_overlap(lengths, array(length - 1, length, length + 1))
        )

    logged_ids = flights.select("aircraft_id").dropna().distinct()
    orphans = with_normalized_id(
        materialize(
            logged_ids.join(registered_ids, "aircraft_id", "left_anti"), "orphans"
        )
    )
    probes = (
        filter_by_length(orphans, with_normalized_id(aircraft))
        .select(normalized_id)
        .distinct()
    )
    probes = probes.select(
        normalized_id,
        inline(
            concat(
                *(
                    _wildcard_join_keys(normalized_id, length + delta)
                    for delta in (-1, 0, 1)
                )
            )
        ),
    )
    targets = (
        filter_by_length(with_normalized_id(registered_ids), orphans)
        .groupBy(normalized_id)
        .agg(F.min("aircraft_id").alias("suggested_id"), count("*").alias("spellings"))
        .select(
            normalized_id.alias("target"),
            "suggested_id",
            "spellings",
            inline(_wildcard_join_keys(normalized_id, length)),
        )
        .drop("head", "tail")
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so broadcasting is unsafe.
    best_matches = (
        probes.join(targets.hint("merge"), "pattern")
        .withColumn("edits", _wildcard_edit_distance(normalized_id, col("target")))
        .filter(col("edits") >= 0)
        .select(normalized_id, "suggested_id", "spellings", "edits")
        .distinct()
        .groupBy(normalized_id)
        .agg(
            F.min(struct("edits", "suggested_id")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return skew_join(orphans, best_matches, ["plain"]).select(
        col("aircraft_id").alias("orphan_id"),
        "best.suggested_id",
        "best.edits",
        "candidates",
    )


def attribute_orphan_hours(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Return total hours per registered aircraft, including hours from unambiguously matched orphan ids.

    The log is pre-aggregated by id, so matching and reassignment operate on ids rather than flights.
    """
    hours = col("flight_duration_hours")
    totals_by_id = materialize(
        flights.filter(col("aircraft_id").isNotNull() & is_plausible_duration(hours))
        .groupBy("aircraft_id")
        .agg(count("*").alias("flights"), F.sum(hours).alias("hours")),
        "logged-ids",
    )
    unique_matches = (
        match_orphan_ids(aircraft, totals_by_id)
        .filter(col("candidates") == 1)
        .select(col("orphan_id").alias("aircraft_id"), "suggested_id")
    )
    is_reassigned = col("suggested_id").isNotNull()
    attributed_totals = (
        totals_by_id.join(unique_matches, "aircraft_id", "left")
        .groupBy(coalesce("suggested_id", "aircraft_id").alias("aircraft_id"))
        .agg(
            count_if(is_reassigned).alias("recovered_ids"),
            F.sum(when(is_reassigned, col("flights"))).alias("recovered_flights"),
            F.sum(when(is_reassigned, col("hours"))).alias("recovered_hours"),
            F.sum("hours").alias("hours"),
        )
    )
    return (
        register(aircraft)
        .join(attributed_totals, "aircraft_id", "left")
        .select(
            "aircraft_id",
            "model",
            zeroifnull("recovered_ids").alias("recovered_ids"),
            zeroifnull("recovered_flights").alias("recovered_flights"),
            round_hours(zero_if_null(col("recovered_hours"))).alias("recovered_hours"),
            round_hours(add_hours(col("initial_hours"), col("hours"))).alias(
                "total_hours"
            ),
        )
    )
