"""Person id normalisation and validation. Ids are always strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, replace, rtrim, when

ID_LENGTH = 13


def person_id(cnic: Column | str) -> Column:
    """Remove dashes from a card sheet id, leaving all other characters unchanged."""
    return replace(cnic, lit("-"), lit(""))


def is_valid_id(id_number: Column | str, digits_only: bool = False) -> Column:
    """Return whether the id has 13 characters, ignoring trailing spaces. ``digits_only`` requires ASCII digits."""
    trimmed_id = rtrim(id_number)
    if digits_only:
        return trimmed_id.rlike(rf"\A[0-9]{{{ID_LENGTH}}}\z")
    return length(trimmed_id) == ID_LENGTH


def id_status(id_number: Column | str) -> Column:
    """Classify an id as ``digits``, ``other_characters``, ``wrong_length`` or ``missing``."""
    return (
        when(is_valid_id(id_number, digits_only=True), "digits")
        .when(is_valid_id(id_number), "other_characters")
        .when(rtrim(id_number) != "", "wrong_length")
        .otherwise("missing")
    )
