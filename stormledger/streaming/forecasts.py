"""Streaming views over Silver rows: latest forecasts, regional outlooks and alert changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from stormledger.functions.hazards import is_alert
from stormledger.operators.dashboard import HEADLINE_MAXIMA
from stormledger.operators.ordering import first_per_key, latest_per_key
from stormledger.operators.revisions import band_changes
from stormledger.operators.scoring import with_hazards, with_risk_score
from stormledger.schemas import CITY_DATE_KEY, MEASURES, SCORED, select_fields
from stormledger.session import broadcast_if_small, checkpoint_reliably
from stormledger.sources.versioned import VersionedTable, list_week_partitions
from stormledger.streaming.job import StatefulJob, is_batch_committed
from stormledger.streaming.logs import BatchLog

_REGION_DATE_KEY = ["region", "forecast_date"]
_WEIGHTED_VALUES_SCHEMA = (
    "region string, forecast_date date, measure string, value double, weight long"
)
_OUTLOOK_SCHEMA = (
    "region string, forecast_date date, city_count long, alert_count long, "
    "max_risk double, max_temperature double, max_rain double"
)
_ALERT_CHANGES_SCHEMA = (
    "city string, forecast_date date, run_date date, previous_band string, band string, "
    "previous_score double, risk_score double"
)


class LatestForecasts(StatefulJob):
    """Maintains the latest scored forecast per city and date in ``table``. Runs may arrive out of order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        columns = (
            "city",
            "admin_name",
            "lat",
            "lng",
            "forecast_date",
            "run_date",
            *MEASURES,
        )
        schema = select_fields(SCORED, *columns).add("versions", LongType())
        self.table = BatchLog(
            spark, f"{root}/latest", schema, "forecast_date", _get_latest_revisions
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows.drop("source_seq"), CITY_DATE_KEY, versions=F.count("*")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(with_hazards(batch_df), batch_id)


class RegionOutlook(StatefulJob):
    """Maintains each region's daily headline metrics over the current forecasts in ``table``.

    A revision adds its values with weight 1 and retracts the values it replaces with weight -1. This is enough
    to update the aggregates incrementally, unless a current maximum is retracted. Only then is that region and
    date recomputed from ``tallies``, which stores the net weight of every value.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tallies = BatchLog(
            spark,
            f"{root}/tallies",
            StructType.fromDDL(_WEIGHTED_VALUES_SCHEMA),
            "forecast_date",
            _sum_net_weights,
        )
        self.table = VersionedTable(
            spark,
            f"{root}/outlook",
            StructType.fromDDL(_OUTLOOK_SCHEMA),
            "forecast_date",
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        latest = F.array_max("history")
        previous = F.array_max(
            F.filter("history", lambda version: ~_is_in_current_batch(version))
        )
        weighted_versions = F.array(
            latest.withField("weight", F.lit(1)),
            previous.withField("weight", F.lit(-1)),
        )
        changes = _collect_version_histories(
            rows, "admin_name", *HEADLINE_MAXIMA.values()
        ).select("forecast_date", F.inline(weighted_versions))
        measures = F.map_from_arrays(
            F.lit(list(HEADLINE_MAXIMA)), F.array(*HEADLINE_MAXIMA.values())
        )
        regional_changes = changes.withColumnRenamed("admin_name", "region").filter(
            F.isnotnull("region")
        )
        return regional_changes.select(
            *_REGION_DATE_KEY, F.explode(measures).alias("measure", "value"), "weight"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = checkpoint_reliably(_sum_net_weights(batch_df))
        self.tallies.add(changes, batch_id)
        if is_batch_committed(self.table, batch_id):
            return
        weeks = list_week_partitions(changes, "forecast_date")
        existing_outlook = self.table.read(weeks)
        partial_aggs = existing_outlook.unionByName(_compute_contributions(changes))

        maxima = existing_outlook.unpivot(
            _REGION_DATE_KEY, list(HEADLINE_MAXIMA), "measure", "value"
        )
        retracted_maxima = changes.filter(F.col("weight") < 0).join(
            maxima, maxima.columns
        )
        stale_keys = checkpoint_reliably(retracted_maxima.select(*_REGION_DATE_KEY))
        if not stale_keys.isEmpty():
            stale_keys = broadcast_if_small(stale_keys)
            net_weights = _sum_net_weights(
                self.tallies.entries(weeks).join(
                    stale_keys, _REGION_DATE_KEY, "left_semi"
                )
            )
            partial_aggs = partial_aggs.join(
                stale_keys, _REGION_DATE_KEY, "left_anti"
            ).unionByName(_compute_contributions(net_weights))

        outlook = partial_aggs.groupBy(*_REGION_DATE_KEY).agg(
            *(F.sum(name).alias(name) for name in ("city_count", "alert_count")),
            *(F.max(name).alias(name) for name in HEADLINE_MAXIMA),
        )
        self.table.replace(
            outlook.filter(F.col("city_count") > 0), weeks, batch_id=batch_id
        )


class AlertChanges(StatefulJob):
    """Appends a change record to ``table`` whenever a run changes the risk band for a city and date.

    Runs must arrive complete and in chronological order.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = BatchLog(
            spark,
            f"{root}/notices",
            StructType.fromDDL(_ALERT_CHANGES_SCHEMA),
            "run_date",
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        versions = _collect_version_histories(rows, "risk_score").select(
            "*", F.posexplode("history").alias("place", "version")
        )
        previous_score = F.get("history.risk_score", F.col("place") - 1).alias(
            "previous_score"
        )
        return band_changes(
            versions.filter(_is_in_current_batch(F.col("version"))).select(
                *CITY_DATE_KEY, "version.*", previous_score
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, CITY_DATE_KEY, -F.col("versions"))


def _collect_version_histories(rows: DataFrame, *columns: str) -> DataFrame:
    """Collect the ``history`` of each city and date in a micro-batch: one version per run, oldest first."""
    timestamped = with_risk_score(rows).withColumn("batch_time", F.current_timestamp())
    history = F.sort_array(F.collect_list(F.struct("run_date", *columns, "batch_time")))
    return timestamped.groupBy(*CITY_DATE_KEY).agg(history.alias("history"))


def _is_in_current_batch(version: Column) -> Column:
    """Check whether a version arrived in this micro-batch. A batch's timestamp is fixed, even across retries."""
    return version["batch_time"] == F.current_timestamp()


def _sum_net_weights(tallies: DataFrame) -> DataFrame:
    net_weights = tallies.groupBy(*_REGION_DATE_KEY, "measure", "value").agg(
        F.sum("weight").alias("weight")
    )
    return net_weights.filter(F.col("weight") != 0)


def _compute_contributions(tallies: DataFrame) -> DataFrame:
    """Convert each weighted value into count deltas and a candidate maximum for its region and date."""
    measure = F.col("measure")
    weight = F.col("weight")
    city_delta = F.when(measure == "max_risk", weight).otherwise(0)
    return tallies.select(
        *_REGION_DATE_KEY,
        city_delta.alias("city_count"),
        F.when(is_alert("value"), city_delta).otherwise(0).alias("alert_count"),
        *(
            F.when((measure == name) & (weight > 0), F.col("value")).alias(name)
            for name in HEADLINE_MAXIMA
        ),
    )
