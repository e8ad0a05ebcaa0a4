"""Landed JSON envelopes of pet records flattened to one CSV row per pet.

Each envelope holds an array ``pets`` of records. A record becomes a row
``name, species, birthYear, photo, favFoods`` with the food list joined by
``", "`` (markup and commas kept as they are; a NULL or empty list gives the
empty string). A NULL record or a NULL food stops the job. A multi-line
JSON file cannot be split, so the reader scales by the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.text import join_array, require_no_null_elements
from marthouse.sinks.files import write_csv
from marthouse.sources.files import read_csv_text, read_json_documents, read_table
from marthouse.sources.schemas import PET_ENVELOPE

OUTPUT_COLUMNS = ["name", "species", "birthYear", "photo", "favFoods"]


def flatten_records(envelopes: DataFrame, array_field: str = "pets") -> DataFrame:
    """One row per record of every envelope, in order, foods joined into text."""
    pets = envelopes.select(F.explode(require_no_null_elements(array_field, array_field)).alias("p"))
    return pets.select(
        F.col("p.name").alias("name"), F.col("p.species").alias("species"),
        F.col("p.birthYear").alias("birthYear"), F.col("p.photo").alias("photo"),
        join_array("p.favFoods", ", ", "favFoods").alias("favFoods"))


def json_to_flat_job(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Landed envelope files -> flat CSV with a header; returns the rows read back.

    Envelopes are read with the declared schema in FAILFAST mode, so a
    malformed file stops the job instead of giving no rows. Empty text is
    written as an empty field; ``favFoods`` is never NULL, so an empty field
    there reads back as the empty string. ``dst`` must not exist yet.
    """
    flat = flatten_records(read_json_documents(spark, src, PET_ENVELOPE, multi_line=True))
    write_csv(flat.select(*OUTPUT_COLUMNS), dst, empty_as_blank=True)
    return read_csv_text(spark, dst, multi_line=True).withColumn("favFoods", F.coalesce(F.col("favFoods"), F.lit("")))


def flatten_pet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat pet rows from the landed envelopes table."""
    return flatten_records(read_table(spark, tables_dir, "pet_envelopes"))


FLATTEN_PET_RECORDS_SQL = """
SELECT p.name, p.species, p.birthYear, p.photo,
       coalesce(array_to_string(p.favFoods, ', '), '') AS favFoods
FROM (SELECT unnest(pets) AS p FROM pet_envelopes)"""
