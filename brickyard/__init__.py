"""brickyard: data-warehouse building blocks written as Spark DataFrame jobs.

The package turns raw extracts into typed tables and answers the questions asked of
them: a movie ratings warehouse, a hero tournament, a festival catalogue, type 2
history tables, de-duplicated creature feeds with their reports, and a Data Vault
fed in batch or from message streams.

Subpackages
-----------
functions   Column -> Column helpers (date parsing, hashing, title cleaning, ...).
operators   DataFrame -> DataFrame building blocks (numbering, ranking, SCD2, ...).
sources     Readers and writers: declared-schema extracts, catalog tables, messages.
plans       The jobs themselves, one module per subject area.
streaming   Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
