import random
from datetime import datetime

import pytest

from stormledger.operators import dimensions
from stormledger.operators.scoring import to_gold
from stormledger.queries import loading, loading_sql
from stormledger.schemas import CITIES, FACTS, REGIONS, SILVER
from stormledger.sources.csv_files import write_csv
from stormledger.sources.database import Database
from stormledger.sources.tables import read_table
from tests.building import city, day, forecast, make_df, region
from tests.comparing import assert_matches_sql, ordered

TOO_LONG, JUST_FITS = "x" * 101, "😀" * 100
SCORED_AT = datetime(2026, 2, 1, 6)


def gold(spark, rows):
    return to_gold(make_df(spark, SILVER, rows), SCORED_AT)


def test_upsert_facts_matches_sql_and_assigns_unique_ids_to_new_rows(spark, data_dir):
    merged = loading.upsert_facts(spark, data_dir)
    assert_matches_sql(
        merged.drop("id"), loading_sql.MERGED_FACTS_WITHOUT_IDS, data_dir
    )
    max_existing_id = max(
        row.id
        for row in read_table(spark, data_dir, "weather_details").select("id").collect()
    )
    ids = merged.select("id", "kept_id").collect()
    assert len({row.id for row in ids}) == len(ids)
    assert all(
        row.id > max_existing_id if row.kept_id is None else row.id == row.kept_id
        for row in ids
    )


def test_constraint_checks_skip_existing_dimension_names(spark):
    rows = [
        forecast(1, TOO_LONG, 1, admin_name=None),
        forecast(2, "B", 1, admin_name=TOO_LONG),
    ]
    rows += [
        forecast(3, "y" * 101, 1, admin_name=None),
        forecast(4, "y" * 101, 2, admin_name="z" * 101),
    ]
    regions = make_df(spark, REGIONS, [region(1, TOO_LONG)])
    cities = make_df(spark, CITIES, [city(1, TOO_LONG)])
    violations = dimensions.find_constraint_violations(
        dimensions.get_city_occurrences(make_df(spark, SILVER, rows), regions, cities)
    )
    rules = ("long_city_name", "long_region_name", "no_region")
    assert ordered(violations) == [(day(1), "y" * 101, rule, 2) for rule in rules]
