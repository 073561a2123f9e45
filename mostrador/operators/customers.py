"""Customer tables: staff directory and account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.ordering import global_position

PROFILE_COLUMNS = (
    "id", "name", "email", "role", "created_at", "phone", "document_number", "address", "city",
    "postal_code", "country", "verificado", "google_id", "avatar_url",
)


def user_directory(users: DataFrame) -> DataFrame:
    """Staff list of users: id, name, email and role, numbered by id."""
    return global_position(users.select("id", "name", "email", "role"), [F.col("id").asc_nulls_first()])


def user_profiles(users: DataFrame) -> DataFrame:
    """The fourteen-column account profile of every user; no password or status."""
    return users.select(*PROFILE_COLUMNS)
