"""Readers for the audit's input tables, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
FILE_DELIVERIES = "file_deliveries"
FILE_COLUMNS = "file_columns"
AUDIT_RUNS = "audit_runs"
TAXI_ZONES = "taxi_zones"
TRIP_CHARGES = "trip_charges"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_RECORDS)


def file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILE_DELIVERIES)


def file_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILE_COLUMNS)


def audit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AUDIT_RUNS)


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_ZONES)


def trip_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_CHARGES)
