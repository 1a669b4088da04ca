"""Population reports over whitespace-separated person lines ``id gender height``.

A line with exactly three fields, an integer id and an integer height parses
to a person; any other line becomes the sentinel person ``(0, 'C', -1)`` so
that malformed input stays visible in per-gender counts.  Gender is kept as
written (case-sensitive).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import field, integer_or_null
from tidemark.operators.ingest import SENTINEL as SENTINEL_ROW
from tidemark.operators.ingest import Layout, ingest_lines
from tidemark.operators.topk import top_k
from tidemark.session import scratch_path
from tidemark.sources.tables import load

SENTINEL = (0, "C", -1)
TALL_THRESHOLDS = {"M": 180, "F": 170}


PEOPLE = Layout(
    columns={
        "id": lambda f: integer_or_null(field(f, 1), "bigint"),
        "gender": lambda f: field(f, 2),
        "height": lambda f: integer_or_null(field(f, 3), "int"),
    },
    required=("id", "height"),
    least_fields=3,
    most_fields=3,
    sentinel=dict(zip(("id", "gender", "height"), SENTINEL)),
)


def ingest_people(lines: DataFrame, on_error: str = SENTINEL_ROW) -> DataFrame:
    """One typed row per distinct line; malformed lines become the sentinel row unless ``on_error`` says otherwise."""
    return ingest_lines(lines, PEOPLE, on_error).rows


def people_rejects(lines: DataFrame) -> DataFrame:
    """The distinct lines that are no person, unchanged."""
    return ingest_lines(lines, PEOPLE).rejects


def _is_sentinel():
    return (F.col("id") == SENTINEL[0]) & (F.col("gender") == SENTINEL[1]) & (F.col("height") == SENTINEL[2])


def population_by_gender(people: DataFrame) -> DataFrame:
    return people.groupBy("gender").agg(F.count(F.lit(1)).alias("people"))


def count_taller_than(people: DataFrame, thresholds: Mapping[str, int] = TALL_THRESHOLDS) -> DataFrame:
    """One row per threshold gender, always present: people of that gender above its threshold.

    A single global aggregate with one conditional count per gender, then
    unpivoted; the scan happens once and the result always has every gender.
    """
    counts = people.agg(
        *[
            F.count_if((F.col("gender") == g) & (F.col("height") > t)).alias(f"n{i}")
            for i, (g, t) in enumerate(thresholds.items())
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(g).alias("gender"), F.lit(t).cast("int").alias("threshold"), F.col(f"n{i}").alias("taller"))
            for i, (g, t) in enumerate(thresholds.items())
        ]
    )
    return counts.select(F.inline(rows))


def average_height(people: DataFrame, gender: str = "M") -> DataFrame:
    """Mean height of one gender; one row, NULL mean when the gender has no rows."""
    return people.where(F.col("gender") == gender).agg(
        F.lit(gender).alias("gender"), F.avg("height").cast("double").alias("avg_height")
    )


def max_height(people: DataFrame, gender: str = "F") -> DataFrame:
    """Greatest height of one gender; one row, NULL when the gender has no rows."""
    return people.where(F.col("gender") == gender).agg(
        F.lit(gender).alias("gender"), F.max("height").alias("max_height")
    )


def tallest_people(people: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` tallest real people, ties by smaller id, then file and line."""
    real = people.where(~_is_sentinel())
    order = [F.desc("height"), F.asc("id"), F.asc("file_name"), F.asc("line_no")]
    return top_k(real, order, k).select("rank", "id", "gender", "height")


def height_distribution(people: DataFrame, band: int = 10) -> DataFrame:
    """Head count per gender and ``band``-cm height band (floor division, so -172 is in -180)."""
    real = people.where(~_is_sentinel())
    band_start = (F.floor(F.col("height") / band) * band).cast("int")
    return real.groupBy("gender", band_start.alias("band_start")).agg(F.count(F.lit(1)).alias("people"))


def height_report(people: DataFrame, thresholds: Mapping[str, int] = TALL_THRESHOLDS) -> DataFrame:
    """Per gender: head count, mean and greatest height, and the count above its threshold."""
    tall = F.lit(False)
    for g, t in thresholds.items():
        tall = tall | ((F.col("gender") == g) & (F.col("height") > t))
    return people.groupBy("gender").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("height").cast("double").alias("avg_height"),
        F.max("height").alias("max_height"),
        F.count_if(tall).alias("tall"),
    )


def population_height_report(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The people job: parse once into a written table, then report from it.

    The parsed table is written under ``out_dir/people`` (cutting lineage, and
    surviving lost executors); the 50 tallest people are written to
    ``out_dir/tallest_people`` as a side output.  Returns the per-gender report.
    """
    ingest_people(lines).write.mode("errorifexists").parquet(f"{out_dir}/people")
    people = spark.read.parquet(f"{out_dir}/people")
    tallest_people(people).write.mode("errorifexists").parquet(f"{out_dir}/tallest_people")
    return height_report(people)


# Jobs over a data folder holding ``people_lines``.


def _people(spark, data_dir):
    return ingest_people(load(spark, data_dir, "people_lines"))


def run_ingest_people(spark, data_dir):
    return _people(spark, data_dir)


def run_population_by_gender(spark, data_dir):
    return population_by_gender(_people(spark, data_dir))


def run_count_taller_than(spark, data_dir):
    return count_taller_than(_people(spark, data_dir))


def run_average_height(spark, data_dir):
    return average_height(_people(spark, data_dir))


def run_max_height(spark, data_dir):
    return max_height(_people(spark, data_dir))


def run_tallest_people(spark, data_dir):
    return tallest_people(_people(spark, data_dir))


def run_height_distribution(spark, data_dir):
    return height_distribution(_people(spark, data_dir))


def run_population_height_report(spark, data_dir):
    lines = load(spark, data_dir, "people_lines")
    return population_height_report(spark, lines, scratch_path(spark, "population"))
