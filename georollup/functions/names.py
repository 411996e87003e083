"""Display name normalisation, so that equivalent spellings compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    java_method,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)


def normalised_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, trimming and collapsing whitespace."""
    # Spark has no built-in NFC function. Its bundled ICU library keeps the work in the JVM.
    nfc_name = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    # The UNICODE collation makes lowercasing independent of the executor's locale.
    lowercase_name = collate(lower(collate(nfc_name, "UNICODE")), "UTF8_BINARY")
    return when(
        name.isNotNull(), trim(regexp_replace(lowercase_name, r"[ \t\r\n]+", " "))
    )
