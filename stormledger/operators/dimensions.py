"""Find new regions and cities in a forecast batch, and the runs that violate dimension constraints.

Names are matched exactly. The first occurrence is the one with the lowest ``run_date``, then ``source_seq``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.control import all_matching_labels
from stormledger.operators.ordering import first_per_key
from stormledger.schemas import MAX_NAME_LENGTH

APPEARANCE_ORDER = ["run_date", "source_seq"]

# Rules that no longer apply to a city once an earlier run has stored it.
_FIRST_LOAD_RULES = ["no_region", "no_coordinates"]


def is_name_too_long(col_name: str) -> Column:
    """Check whether a name exceeds the warehouse's character limit; false for null."""
    return F.isnotnull(col_name) & (F.length(col_name) > MAX_NAME_LENGTH)


def with_city_id(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_id`` by looking up ``city``: null for an unmatched name, the highest id for a duplicated one."""
    return df.join(_get_max_id_by_name(cities).toDF("city", "city_id"), "city", "left")


def with_admin_id(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``admin_id`` by looking up ``admin_name``, with the same matching rules as ``with_city_id``."""
    return df.join(
        _get_max_id_by_name(regions).toDF("admin_name", "admin_id"),
        "admin_name",
        "left",
    )


def get_city_occurrences(
    batch: DataFrame, regions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the first occurrence and row count per run, city and region, flagging new cities and regions.

    This is the only scan of the batch needed to validate and load the region and city dimensions.
    """
    occurrences = batch.groupBy("city", "run_date", "admin_name").agg(
        F.min("source_seq").alias("source_seq"),
        F.min_by("lat", "source_seq").alias("lat"),
        F.min_by("lng", "source_seq").alias("lng"),
        F.count("*").alias("rows"),
    )
    joined = with_city_id(_flag_new_regions(occurrences, regions), cities)
    return joined.withColumn("new_city", F.isnull("city_id")).drop("city_id")


def get_region_occurrences(batch: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per run and region, like ``get_city_occurrences`` but for regions only."""
    occurrences = batch.groupBy("admin_name", "run_date").agg(
        F.min("source_seq").alias("source_seq")
    )
    return _flag_new_regions(occurrences, regions)


def find_new_regions(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each region missing from the dimension, keyed by ``name``."""
    regions = occurrences.filter("new_region").select(
        F.col("admin_name").alias("name"), *APPEARANCE_ORDER
    )
    return first_per_key(regions, ["name"], F.struct(*APPEARANCE_ORDER))


def find_new_cities(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each new city, keyed by ``name``, with that row's coordinates and region."""
    cities = occurrences.filter("new_city").select(
        F.col("city").alias("name"), "lat", "lng", "admin_name", *APPEARANCE_ORDER
    )
    return first_per_key(cities, ["name"], F.struct(*APPEARANCE_ORDER))


def find_constraint_violations(occurrences: DataFrame) -> DataFrame:
    """Return one row per run, city and ``rule`` that would be violated if the run were loaded in isolation."""
    return _aggregate_rule_violations(occurrences).select(
        "run_date", "city", F.explode("rules").alias("rule"), "city_rows"
    )


def find_rejected_runs(occurrences: DataFrame) -> dict[date, str]:
    """Map each run that a sequential, oldest-first load would reject to a rule it violates.

    A city without a region is valid once an earlier run has stored it, unless that run is also rejected.
    Start with all runs as candidates, reject those that still fail, and repeat while any remaining run
    depends on a rejected one. ``occurrences`` may be scanned several times, so checkpoint it first.
    """
    rule_results = _aggregate_rule_violations(occurrences)
    stored_on = F.min(F.when(F.size("rules") == 0, F.col("run_date"))).over(
        Window.partitionBy("city")
    )
    is_exempt = F.col("rule").isin(_FIRST_LOAD_RULES) & (
        F.col("stored_on") < F.col("run_date")
    )
    rejected: dict[date, str] = {}
    while True:
        candidates = rule_results.filter(
            ~F.col("run_date").isin(list(rejected))
        ).withColumn("stored_on", stored_on)
        violations = candidates.withColumn("rule", F.explode("rules"))
        # Collects at most one row per pair of runs: the violating run and the run its exemption depends on, if any.
        run_violations = (
            violations.groupBy("run_date", F.when(is_exempt, F.col("stored_on")))
            .agg(F.min("rule"))
            .collect()
        )
        rejected |= {
            run: rule for run, depends_on, rule in run_violations if depends_on is None
        }
        if not any(
            run not in rejected and depends_on in rejected
            for run, depends_on, _ in run_violations
        ):
            return rejected


def _get_max_id_by_name(dimension: DataFrame) -> DataFrame:
    return dimension.groupBy("name").agg(F.max("id"))


def _flag_new_regions(occurrences: DataFrame, regions: DataFrame) -> DataFrame:
    joined = with_admin_id(occurrences, regions)
    return joined.withColumn(
        "new_region", F.isnotnull("admin_name") & F.isnull("admin_id")
    ).drop("admin_id")


def _aggregate_rule_violations(occurrences: DataFrame) -> DataFrame:
    def evaluate_on_first_row(condition: Column) -> Column:
        return F.min_by(condition, "source_seq")

    is_new = F.bool_or("new_city")
    rules = {
        "long_city_name": is_new & is_name_too_long("city"),
        "long_region_name": F.bool_or(
            F.col("new_region") & is_name_too_long("admin_name")
        ),
        "no_region": is_new & evaluate_on_first_row(F.isnull("admin_name")),
        "no_coordinates": is_new
        & evaluate_on_first_row(F.isnull("lat") | F.isnull("lng")),
        "no_name": F.isnull("city"),
    }
    return occurrences.groupBy("city", "run_date").agg(
        all_matching_labels(rules).alias("rules"), F.sum("rows").alias("city_rows")
    )
