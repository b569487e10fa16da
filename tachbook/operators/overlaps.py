"""Uploads that carry the same flights: as pairs of files, and as groups to reload together."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tachbook.scaling.components import find_connected_components
from tachbook.scaling.sizes import get_shuffle_partitions
from tachbook.scaling.skew import find_duplicate_candidates, skew_join
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import parse_uploads
from tachbook.workspace import materialize

_FILES_PER_BLOCK = 256
_WORD_BITS = 64


def _extract_file_flights(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flights, with a duration, that files may share, and each file's number of ``flights``.

    The files are parsed once and their records shuffled once; all later steps see only the flight
    ids that occur more than once. Those come as distinct pairs of ``file_name`` and ``flight_id``.
    """
    timed = parse_uploads(uploads, FLIGHTS).dropna(subset="flight_id")
    timed = timed.filter(col("flight_duration_hours").isNotNull())
    records = materialize(timed.select("file_name", "flight_id"), "uploaded-flights")
    repeats = (
        find_duplicate_candidates(records, "flight_id")
        .groupBy("file_name", "flight_id")
        .count()
    )
    repeats = materialize(repeats, "repeated-flights")
    sizes = (
        records.select("file_name", lit(1).alias("flights"))
        .union(repeats.select("file_name", 1 - col("count")))
        .groupBy("file_name")
        .agg(F.sum("flights").alias("flights"))
    )
    return repeats.drop("count"), sizes


def find_overlapping_file_pairs(
    uploads: DataFrame, files_per_block: int = _FILES_PER_BLOCK
) -> DataFrame:
    """Pairs of files with flights in common.

    Files are never paired flight by flight. All flights that occur in the same set of files are reduced
    to one weighted stand-in, and up to 64 stand-ins with similar sets to the bits of one word. Two files
    meet once per word, where the bits that both have are counted. A word's files are cut into blocks to
    spread them over tasks. Where the result itself would be too large, use ``resend_groups``.
    """
    carried, sizes = _extract_file_flights(uploads)
    members = materialize(
        _build_file_bitmaps(carried, files_per_block).join(sizes, "file_name"),
        "file-words",
    )
    file = struct("file_name", "flights")
    home = pmod(xxhash64("file_name"), col("blocks"))
    hosts = members.select(
        "word", "planes", "bits", file.alias("host"), home.alias("block")
    )
    guests = members.select(
        "word",
        col("bits").alias("guest_bits"),
        file.alias("guest"),
        home.alias("home"),
        explode(sequence(lit(0), home)).alias("block"),
    )
    in_both = col("bits").bitwiseAND(col("guest_bits"))
    weight = aggregate(
        "planes",
        lit(0).cast("bigint"),
        lambda total, plane: total
        + plane.weight * bit_count(in_both.bitwiseAND(plane.bits)),
    )
    lesser = least("host", "guest")
    greater = greatest("host", "guest")
    shared = col("shared_flights")
    a = col("flights_a")
    b = col("flights_b")
    relation = (
        when(shared == greatest(a, b), "same")
        .when(shared == least(a, b), "contained")
        .otherwise("partial")
    )
    # The join's input is small next to its output, so neither its width nor its method may be left
    # to the input's size.
    return (
        hosts.repartition(get_shuffle_partitions(hosts), "word", "block")
        .join(guests.hint("merge"), ["word", "block"])
        .filter(
            (col("block") < col("home"))
            | (col("host.file_name") < col("guest.file_name"))
        )
        .select(
            lesser.file_name.alias("file_a"),
            greater.file_name.alias("file_b"),
            lesser.flights.alias("flights_a"),
            greater.flights.alias("flights_b"),
            weight.alias("weight"),
        )
        .groupBy("file_a", "file_b", a, b)
        .agg(F.sum("weight").alias("shared_flights"))
        .filter(shared > 0)
        .select("file_a", "file_b", shared, a, b, relation.alias("relation"))
    )


def _select_representative_flights(carried: DataFrame) -> DataFrame:
    """For each set of files, known by a 128-bit fingerprint, a ``flight_id`` and the flights' ``weight``.

    Each gets a ``bit`` of a ``word``. Sets share a word if they are of similar size and have the same
    least hash, which they do as often as they overlap. Small sets share with few, for they gain little.
    """
    alike = Window.partitionBy("least_hash", "size_class").orderBy("files", "flight_id")
    capacity = least(_bit_mask(col("size_class")), lit(_WORD_BITS))
    word = struct(
        "least_hash", "size_class", floor(col("place") / capacity).alias("number")
    )
    return (
        carried.groupBy("flight_id")
        .agg(
            count("*").alias("files"),
            F.min(xxhash64(lit(0), "file_name")).alias("least_hash"),
            bit_xor(xxhash64(lit(1), "file_name")).alias("high"),
            bit_xor(xxhash64(lit(2), "file_name")).alias("low"),
        )
        .filter(col("files") > 1)
        .groupBy("files", "least_hash", "high", "low")
        .agg(F.min("flight_id").alias("flight_id"), count("*").alias("weight"))
        .withColumn("size_class", floor(log2("files")))
        .withColumn("place", row_number().over(alike) - 1)
        .withColumns({"word": word, "bit": _bit_mask(col("place") % capacity)})
        .select("flight_id", "files", "weight", "word", "bit")
    )


def _build_file_bitmaps(carried: DataFrame, files_per_block: int) -> DataFrame:
    """The ``bits`` that each file has of each word, with that word's ``blocks`` and ``planes``.

    A plane is a power of two with the bits whose weights contain it, so weights are added by counting bits.
    """
    stand_ins = materialize(_select_representative_flights(carried), "stand-ins")
    power = explode(sequence(lit(0), length(F.bin("weight")) - 1))
    words = (
        stand_ins.withColumn("power", power)
        .filter(getbit("weight", col("power")) == 1)
        .groupBy("word", _bit_mask(col("power")).alias("weight"))
        .agg(bit_or("bit").alias("bits"), F.max("files").alias("files"))
        .groupBy("word")
        .agg(
            collect_list(struct("weight", "bits")).alias("planes"),
            ceil(F.max("files") / files_per_block).alias("blocks"),
        )
    )
    held = skew_join(carried, stand_ins, ["flight_id"]).groupBy("word", "file_name")
    return skew_join(
        materialize(held.agg(bit_or("bit").alias("bits")), "file-bits"), words, ["word"]
    )


def _bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), number.cast("int"))


def group_overlapping_files(uploads: DataFrame) -> DataFrame:
    """Each file's group: all the files that a chain of shared flights connects it to.

    A flight links its files to the least of them only, so the links grow with the records and not
    with the pairs of files. That least file is also where the flight is counted.
    """
    carried, sizes = _extract_file_flights(uploads)
    homes = carried.groupBy("flight_id").agg(F.min("file_name").alias("root"))
    links = materialize(
        skew_join(carried, homes, ["flight_id"])
        .filter(col("root") < col("file_name"))
        .groupBy(col("file_name").alias("node"), "root")
        .agg(count("*").alias("counted_in_root")),
        "file-links",
    )
    facts = (
        uploads.select("file_name"),
        sizes,
        links.select(
            col("node").alias("file_name"), (-col("counted_in_root")).alias("flights")
        ),
        find_connected_components(links).withColumnRenamed("node", "file_name"),
    )
    files = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts)
        .groupBy("file_name")
        .agg(
            coalesce(F.min("root"), "file_name").alias("group_name"),
            zeroifnull(F.sum("flights")).alias("flights"),
        ),
        "file-groups",
    )
    groups = files.groupBy("group_name").agg(
        count("*").alias("group_files"), F.sum("flights").alias("group_flights")
    )
    return skew_join(files, groups, ["group_name"]).select(
        "file_name", "group_name", "group_files", "group_flights"
    )
