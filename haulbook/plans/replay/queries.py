"""Predefined replay of a snapshot folder's requests, run in its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from haulbook.sources.warehouse import Warehouse
