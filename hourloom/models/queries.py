"""Entry points that fit and apply each model to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourloom.models import attrition, hours, profiles
from hourloom.schema import DEFAULT_YEAR
from hourloom.sources.tables import read_attendance, read_report, read_valid_records


def forecast_effective_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's effective hours for each member who reported in November."""
    december = date(DEFAULT_YEAR, 12, 1)
    return hours.forecast_effective_hours(read_valid_records(spark, data_dir), december)


def impute_effective_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute blank or unparseable effective hours, which otherwise count as zero."""
    return hours.impute_effective_hours(read_report(spark, data_dir))


def predict_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member present in October with the risk of being absent for all of November."""
    return attrition.predict_attrition(
        read_attendance(spark, data_dir), date(DEFAULT_YEAR, 10, 1)
    )


def cluster_work_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five work profiles by time allocation."""
    return profiles.cluster_work_profiles(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )


def infer_resource_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each member's role per month, to fill missing roles and flag likely mislabelled ones."""
    return profiles.infer_resource_type(
        read_valid_records(spark, data_dir, DEFAULT_YEAR)
    )
